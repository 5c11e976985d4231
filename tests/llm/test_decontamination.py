"""Benchmark items in documents: copied, with changed values, and absent."""

import random
import re
import tempfile

from thermofeed.llm.decontamination import benchmark_matches, drop_contaminated

# Invented questions for this test.
ITEMS = [(1, "A farmer named Olga sells 12 baskets of red apples for 5 dollars each and buys 12 sacks of seed. How much is left?"),
         (2, "Le train quitte la gare à huit heures et roule vers le nord pendant que la pluie tombe sur les champs."),
         (3, "too short"), (None, "no id but long enough to be matched by a text of many plain words"), (4, None), (2, None)]
FILL = "plain words that say nothing about any of the questions and go on for a while. "


def test_matches(spark):
    item, french = ITEMS[0][1], ITEMS[1][1]
    texts = {
        10: FILL + item + FILL, 11: FILL + french.upper().lower() + " " + FILL, 12: FILL * 9, 13: None, 14: "", 15: item,
        16: FILL + item.replace("12", "31").replace("Olga", "Ivan").replace("5", "7"),
        17: "12 14 16 18 20 22 24 26 28 30 " * 40,
        18: FILL + " ".join(item.split()[:4]) + FILL,
    }
    docs = spark.createDataFrame([(i, t, "x", "y", 0) for i, t in texts.items()] + [(10, texts[10], "x", "y", 0)],
                                 "doc_id long, text string, item_id string, window string, id int")
    benchmark = spark.createDataFrame([(*r, 5) for r in ITEMS], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r for r in benchmark_matches(docs, benchmark, tempfile.mkdtemp() + "/w").collect()}
    assert sorted(got) == [(10, 1), (11, 2), (15, 1), (16, 1)]
    assert got[10, 1].changed_values == 0 and got[16, 1].changed_values == 3
    kept = drop_contaminated(docs, benchmark, tempfile.mkdtemp() + "/w")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [12, 13, 14, 17, 18]


def test_values_must_correspond(spark):
    """The same template with one value replaced by two different ones is no copy of the question."""
    item = "take 12 steps along the old wall then 12 steps back and 12 steps over the small bridge to the mill"
    docs = spark.createDataFrame([(1, item.replace("12", "9")), (2, item.replace("12", "9", 1).replace("12", "8", 1))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in benchmark_matches(docs, benchmark, tempfile.mkdtemp() + "/w").collect()] == [1]


def test_each_occurrence_has_its_own_values(spark):
    item = ITEMS[0][1]
    other = [item.replace("12", n).replace("Olga", name).replace("5", "7") for n, name in (("31", "Ivan"), ("45", "Rosa"))]
    texts = [" ".join([FILL, other[0], FILL, other[1], FILL]), " ".join(other), other[0] + FILL + "It sells 99 baskets of red apples for 3 dollars each and buys 4 sacks."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    got = {r.doc_id: r.changed_values for r in benchmark_matches(docs, benchmark, tempfile.mkdtemp() + "/w").collect()}
    assert got == {0: 3, 1: 3, 2: 3}


def test_names_that_open_sentences(spark):
    item = "Tom has 12 red apples at home. Tom buys 5 more at the market. Tom eats 3 of them today. How many are left?"
    texts = [FILL + item.replace("Tom", "Bob"), item.lower(), item.replace("Tom", "Bob", 1).replace("How", "So how"), FILL]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: (r.matched_windows, r.item_windows, r.changed_values) for r in benchmark_matches(docs, benchmark, tempfile.mkdtemp() + "/w").collect()}
    assert got[0] == (17, 17, 1) and got[1] == (17, 17, 0) and 3 not in got


def test_items_without_template_windows_match_as_a_whole(spark):
    items = ["What is the capital of France?", "What is 17 + 25 + 31 + 44 + 12?", "Add 1 2 3 4 5 6 7 8 9 10 11 12"]
    texts = [FILL + x + " " + FILL for x in items] + [x.replace("France", "Spain").replace("12", "13") for x in items] + ["What is the capital of", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = [(r.doc_id, r.item_id, r.matched_windows, r.item_windows) for r in benchmark_matches(docs, benchmark, tempfile.mkdtemp() + "/w").collect()]
    assert sorted(got) == [(0, 0, 1, 1), (1, 1, 1, 1), (2, 2, 1, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEMS[0][1])], "doc_id long, text string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert benchmark_matches(docs.limit(0), benchmark, tempfile.mkdtemp() + "/w").collect() == []
    assert drop_contaminated(docs, benchmark.limit(0), tempfile.mkdtemp() + "/w").count() == 1


def test_matches_agree_with_a_plain_comparison_of_all_windows(spark):
    """Made-up texts in small letters, where a document gives each number of an item one other number throughout."""
    rnd = random.Random(9)
    words = ["".join(rnd.choice("bdfglmnprstv") + rnd.choice("aeiou") for _ in range(3)) for _ in range(400)]
    plain = lambda n: [rnd.choice(words) for _ in range(n)]
    items, docs = [], []
    for i in range(12):
        item = plain(rnd.choice([9, 20, 60]))
        for j in range(4, len(item), 9):
            item[j] = str(1000 * i + j)
        items.append(item)
    for _ in range(300):
        text = plain(rnd.choice([0, 5, 80]))
        for item in rnd.sample(items, rnd.choice([0, 1, 2])):
            first = rnd.randrange(len(item) // 2)
            shift = rnd.choice([0, 50_000])
            part = item[first:first + rnd.choice([8, 15, 60])]
            text += [str(int(w) + shift) if w.isdigit() else w for w in part] + plain(rnd.choice([1, 30]))
        docs.append(text)

    def windows(tokens):
        form = [re.sub("[0-9]+", "#", w) for w in tokens]
        return [tuple(form[i:i + 8]) for i in range(len(form) - 7)]

    expected = {}
    for d, text in enumerate(docs):
        for i, item in enumerate(items):
            found = sum(w in set(windows(text)) for w in windows(item))
            if found and found >= 0.4 * len(windows(item)):
                expected[d, i] = found, len(windows(item))
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    got = {(r.doc_id, r.item_id): (r.matched_windows, r.item_windows) for r in benchmark_matches(*tables, tempfile.mkdtemp() + "/w").collect()}
    assert len(expected) > 50 and got == expected

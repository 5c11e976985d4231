"""Personal data patterns compared with plain regular expressions. All addresses and numbers are made up for the test."""

import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermofeed.llm.personal_data import Marks, find_personal_data, fixed_spans, passes_luhn, proposals, redact, side_by_side, train_selector

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    found += [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(CARD, text) if 14 <= len(digits(m[0])) <= 19 and passes_luhn(digits(m[0]))]
    found += [("phone", *m.span()) for m in re.finditer(PHONE, text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], ["email", "ip", "card", "phone"].index(s[0])))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "é", "@", ".", "-", "+", " ", "(", ")", "%", "1", "22", "255", "256", "0001", "4111111111111111", "4111 1111 1111 1111",
                                 "a@b.c", "10.0.0.1", "+1 555 010 9999", "\n"]), max_size=14).map("".join))
def test_fixed_patterns(text):
    assert fixed_spans(text)[0] == plain(text)


def test_trees_add_numbers_of_the_same_form(spark):
    rnd = random.Random(1)
    n = lambda k: "".join(rnd.choice("0123456789") for _ in range(k))
    texts = []
    for i in range(600):
        number = f"({n(3)}) {n(3)}-{n(4)}" if i % 2 else n(rnd.randint(7, 12))
        texts.append(f"Reach us, tel +1 {number} any day." if i % 2 else f"Part number {number} is in stock.")
    texts += ["Reach us, tel (212) 555-0147 any day.", "Part number 84120375 is in stock.", None, ""]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, fixed int")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert [tuple(s) for s in got[i].fixed] == plain(t or "")
        assert set(map(tuple, got[i].fixed)) <= set(map(tuple, got[i].spans))
    assert redact(texts[600], [tuple(s) for s in got[600].spans]) == "Reach us, tel [phone] any day."
    assert not got[601].spans and not got[602].spans and not got[603].spans
    assert find_personal_data(docs.limit(0)).collect() == []


def test_numbers_side_by_side(spark):
    texts = {"4465758382889437 4465758382889437": ["card", "card"], "pay 4111 1111 1111 1111 4111 1111 1111 1111 now": ["card", "card"],
             "+1 (826) 555-4081 190.137.223.204": ["phone", "ip"], "1234 5678 9012 3456 7890 1234": [], "4465758382889438 4465758382889438": []}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got == dict(enumerate(texts.values()))


def test_half_of_the_phone_numbers_lack_a_plus(spark):
    rnd = random.Random(2)
    n = lambda k: "".join(rnd.choice("0123456789") for _ in range(k))
    texts = []
    for i in range(900):
        number = f"({n(3)}) {n(3)}-{n(4)}"
        texts.append((f"Reach us, tel +1 {number} any day.", f"Our desk is at {number} any day.", f"Part number {n(rnd.randint(7, 12))} is in stock.")[i % 3])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_personal_data(docs).collect():
        assert [s.kind for s in r.spans] == ([] if r.doc_id % 3 == 2 else ["phone"]), texts[r.doc_id]


def test_rare_examples_are_learned_from_all_documents(spark, tmp_path):
    # Made-up phone numbers in 60 of 60,000 texts: too few to learn from in any third of them.
    number = F.format_string("(%03d) 555-%04d", F.col("doc_id") % 997, F.col("doc_id") % 9973)
    text = F.when(F.col("doc_id") % 1000 == 0, F.concat(F.lit("Reach us, tel +1 "), number)).when(F.col("doc_id") % 1000 < 3, F.concat(F.lit("Part number 84"), "doc_id"))
    docs = spark.range(60_000).withColumnRenamed("id", "doc_id").withColumn("text", F.coalesce(text, F.lit("no numbers")))
    assert set(train_selector(docs, str(tmp_path))) == {"phone"}


def test_very_long_texts_full_of_numbers():
    # Made-up cards and phone numbers, side by side.
    text = "4111 1111 1111 1111 5500-0000-0000-0004 +49 30 1234567 10.0.0.1, " * 30_000
    begin = time.monotonic()
    fixed, stretches = fixed_spans(text)
    beside = side_by_side(text, stretches, fixed)
    marks = Marks(text, fixed + beside)
    assert sum(marks.apart(span) for span in proposals(text, stretches)) < len(fixed + beside)
    assert len(fixed + beside) >= 90_000 and time.monotonic() - begin < 60

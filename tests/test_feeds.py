"""Feed flattening against brute-force Python parsing, plus small edge cases."""

import json
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq
import pytest

from thermofeed.plans import feeds


def _bodies(data_dir, table):
    t = pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", "body"]).to_pydict()
    return list(zip(t["doc_id"], t["body"]))


def _pets_of(body):
    """The pets of a valid document, None for an invalid one."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    pets = doc.get("pets", []) if isinstance(doc, dict) else False
    pets = [] if pets is None else pets
    if not isinstance(pets, list) or any(isinstance(p, dict) and type(p.get("birthYear")) not in (int, type(None)) for p in pets):
        return None
    return pets


def _pets_brute(docs):
    rows = []
    for doc_id, body in docs:
        pets = _pets_of(body) or []
        for i, p in enumerate(pets):
            if p is None:
                continue
            foods = [f if isinstance(f, str) else json.dumps(f) for f in (p.get("favFoods") or []) if f is not None]
            rows.append((doc_id, i, p.get("name"), p.get("species"), p.get("birthYear"), ", ".join(foods),
                         p.get("photo")))
    return rows


def _foods_brute(docs):
    rows = []
    for doc_id, body in docs:
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            continue
        for i, food in enumerate(root.findall("food")):
            def attr(tag, name):
                el = food.find(tag)
                return None if el is None else el.get(name)
            rows.append((doc_id, i, food.findtext("name"), food.findtext("mfr"), food.findtext("serving"),
                         attr("serving", "units"), attr("calories", "total"), attr("calories", "fat"),
                         food.findtext("total-fat"), food.findtext("saturated-fat"), food.findtext("cholesterol"),
                         food.findtext("sodium"), food.findtext("carb"), food.findtext("fiber"),
                         food.findtext("protein"), food.findtext("vitamins/a"), food.findtext("vitamins/c"),
                         food.findtext("minerals/ca"), food.findtext("minerals/fe")))
    return rows


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_pets_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    got = Counter(tuple(r) for r in feeds.flatten_pet_feeds_job(spark, d).collect())
    assert got == Counter(_pets_brute(_bodies(d, "pet_feeds")))


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_nutrition_matches_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    got = Counter(tuple(r) for r in feeds.flatten_nutrition_feeds_job(spark, d).collect())
    assert got == Counter(_foods_brute(_bodies(d, "nutrition_feeds")))


def test_any_depth_direct_foods_agree(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    every = feeds.flatten_all_food_elements_job(spark, data_dir)
    direct = feeds.flatten_nutrition_feeds_job(spark, data_dir)
    w = Window.partitionBy("doc_id").orderBy("food_index")
    renumbered = every.filter(~F.col("nested")) \
        .withColumn("food_index", (F.row_number().over(w) - 1).cast("int")).drop("nested")
    assert renumbered.exceptAll(direct).count() == 0 and direct.exceptAll(renumbered).count() == 0


def test_foods_at_any_depth_match_a_tree_walk(spark, data_dir):
    def walk(node, depth, found):
        for child in node:
            if child.tag == "food":
                found.append((depth > 0, child.findtext("name")))
            walk(child, depth + 1, found)
        return found

    # Made up for the test: deep nesting, and a text longer than one piece given to the parser.
    deep = "<m><x/><food><name>a</name><food><name>b</name></food><carb>1</carb></food><s><s><food/></s></s></m>"
    bodies = [deep, "<m>" + "<food><name>n</name></food><pad>%s</pad>" % ("p" * 70_000) * 3 + "</m>", deep[:-4], "<food><food/></food>"]
    docs = _feed(spark, bodies).unionByName(
        spark.read.parquet(f"{data_dir}/nutrition_feeds.parquet").selectExpr("doc_id + 1000 AS doc_id", "source_url", "fetched_at", "body"))
    want = []
    for doc_id, body in [(r.doc_id, r.body) for r in docs.select("doc_id", "body").collect()]:
        try:
            want += [(doc_id, i, *food) for i, food in enumerate(walk(ET.fromstring(body), 0, []))]
        except ET.ParseError:
            pass
    got = [(r.doc_id, r.food_index, r.nested, r.name) for r in feeds.all_food_rows(docs).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def _feed(spark, bodies):
    rows = [(i + 1, "https://example.test/doc", None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id bigint, source_url string, fetched_at timestamp, body string")


def test_pet_edge_cases(spark):
    bodies = [
        '{"pets": [{"name": "Ash", "species": "Cat", "birthYear": 2019, "favFoods": ["fish", "<b>cream</b>"],'
        ' "photo": "a.jpg"}, {"name": "Bo", "species": "Dog", "birthYear": 2015, "photo": "b.jpg", "extra": 1},'
        ' {"name": "Cy", "favFoods": []}]}',
        "{}", '{"pets": []}', '{"pets": [', "{'pets': []}", '{"pets": [{"birthYear": "2016"}]}',
        '{"pets": [null, {"name": " Dee ", "favFoods": ["a", null, 7]}]}', '{"pets": null}',
    ]
    parsed = feeds.parse_pet_documents(_feed(spark, bodies))
    rows = sorted(tuple(r) for r in feeds.pet_rows(parsed).collect())
    assert rows == [
        (1, 0, "Ash", "Cat", 2019, "fish, <b>cream</b>", "a.jpg"),
        (1, 1, "Bo", "Dog", 2015, "", "b.jpg"),
        (1, 2, "Cy", None, None, "", None),
        (7, 1, " Dee ", None, None, "a, 7", None),
    ]
    valid = {r.doc_id: r.valid for r in parsed.select("doc_id", "valid").collect()}
    assert valid == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False, 7: True, 8: True}


def test_nutrition_edge_cases(spark):
    body = """<menu>
  <archive><food><name>nested</name></food></archive>
  <food>
    <name>Rice, plain </name><mfr>A &amp; B</mfr>
    <serving units=" cup">1.50</serving><calories total="200" fat="5"/>
    <total-fat>07</total-fat>
    <vitamins><a>1</a></vitamins><minerals><ca>2</ca><fe>3</fe></minerals>
  </food>
  <food><name>first</name><name>second</name><serving units="g"/><fiber/></food>
</menu>"""
    docs = _feed(spark, [body, "<menu><food><name>x</name></food>", "<m><food/></m><extra>"])
    rows = sorted(tuple(r) for r in feeds.food_rows(feeds.parse_nutrition_documents(docs)).collect())
    first = (1, 0, "Rice, plain ", "A & B", "1.50", " cup", "200", "5", "07", None, None, None, None, None, None,
             "1", None, "2", "3")
    second = (1, 1, "first", None, "", "g", None, None, None, None, None, None, None, "", None, None, None, None, None)
    assert rows == [first, second]
    typed = feeds.typed_food_rows(feeds.food_rows(feeds.parse_nutrition_documents(docs))).orderBy("food_index")
    t = typed.first()
    assert (t.name, t.serving_value, t.serving_units, t.total_fat) == ("Rice, plain", 1.5, "cup", 7.0)


def test_surrounding_white_space_of_any_kind_is_allowed(spark):
    docs = _feed(spark, ['\n{"pets": [{"name": "A"}]}\r\n\t', '<m><food><name>x</name></food></m>\n\n'])
    assert [r.valid for r in feeds.parse_pet_documents(docs.filter("doc_id = 1")).collect()] == [True]
    assert [r.valid for r in feeds.parse_nutrition_documents(docs.filter("doc_id = 2")).collect()] == [True]


def _strip_decimal(text):
    import re

    if text is None:
        return None
    t = text.strip()
    return float(t) if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", t) else None


def test_feed_aggregates_match_brute_force(spark, data_dir):
    pets = _pets_brute(_bodies(data_dir, "pet_feeds"))
    species = {}
    for _, _, _, sp, year, _, _ in pets:
        n, lo, hi = species.get(sp, (0, None, None))
        if year is not None:
            lo = year if lo is None else min(lo, year)
            hi = year if hi is None else max(hi, year)
        species[sp] = (n + 1, lo, hi)
    got = {r.species: (r.pets, r.min_birth_year, r.max_birth_year)
           for r in feeds.species_birth_years_job(spark, data_dir).collect()}
    assert got == species

    foods = Counter()
    for doc_id, body in _bodies(data_dir, "pet_feeds"):
        if not any(p[0] == doc_id for p in pets):
            continue
        for p in json.loads(body).get("pets") or []:
            if p is not None:
                foods.update(f if isinstance(f, str) else json.dumps(f) for f in (p.get("favFoods") or [])
                             if f is not None)
    assert {r.food: r.pets for r in feeds.favourite_food_counts_job(spark, data_dir).collect()} == dict(foods)

    rows = _foods_brute(_bodies(data_dir, "nutrition_feeds"))
    typed = {(r.doc_id, r.food_index): r for r in feeds.typed_nutrition_facts_job(spark, data_dir).collect()}
    assert len(typed) == len(rows)
    for row in rows:
        t = typed[(row[0], row[1])]
        assert t.name == (row[2].strip() if row[2] is not None else None)
        assert t.sodium == _strip_decimal(row[11]) and t.calories_total == _strip_decimal(row[6])
    by_mfr = {}
    for row in rows:
        key = row[3].strip() if row[3] is not None else None
        n, cals, sodium = by_mfr.get(key, (0, [], None))
        c, so = _strip_decimal(row[6]), _strip_decimal(row[11])
        by_mfr[key] = (n + 1, cals + ([c] if c is not None else []),
                       so if sodium is None else (sodium if so is None else max(sodium, so)))
    got = {r.mfr: r for r in feeds.manufacturer_nutrition_summary_job(spark, data_dir).collect()}
    assert set(got) == set(by_mfr)
    for k, (n, cals, sodium) in by_mfr.items():
        assert got[k].foods == n and got[k].max_sodium == sodium
        assert (got[k].avg_calories is None) == (not cals)
        if cals:
            assert abs(got[k].avg_calories - sum(cals) / len(cals)) < 1e-9


def test_linearize_report_counts_rows_per_document(spark, data_dir):
    report = {(r.feed, r.doc_id): (r.status, r.rows_out) for r in feeds.linearize_feeds_job(spark, data_dir).collect()}
    pets = Counter(p[0] for p in _pets_brute(_bodies(data_dir, "pet_feeds")))
    foods = Counter(f[0] for f in _foods_brute(_bodies(data_dir, "nutrition_feeds")))
    for doc_id, body in _bodies(data_dir, "pet_feeds"):
        status, n = report[("pets", doc_id)]
        assert status == ("quarantined" if _pets_of(body) is None else "parsed")
        assert n == pets.get(doc_id, 0)
    for doc_id, body in _bodies(data_dir, "nutrition_feeds"):
        status, n = report[("nutrition", doc_id)]
        try:
            ET.fromstring(body)
            assert status == "parsed"
        except ET.ParseError:
            assert status == "quarantined" and n == 0
        assert n == foods.get(doc_id, 0)


def test_each_document_is_parsed_once_per_output(spark, data_dir):
    def parses(df, name):
        return df._jdf.queryExecution().executedPlan().toString().count(name)

    nutrition = feeds.parse_nutrition_documents(spark.read.parquet(f"{data_dir}/nutrition_feeds.parquet"))
    pets = feeds.parse_pet_documents(spark.read.parquet(f"{data_dir}/pet_feeds.parquet"))
    assert parses(feeds.food_rows(nutrition), "from_xml(") == 1
    assert parses(feeds.pet_rows(pets), "from_json(") == 1
    assert parses(feeds.quarantine(pets, "pets"), "from_json(") == 1

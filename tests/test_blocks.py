"""The smaller jobs over documents and files, against plain Python parsers. Deliberately odd labels are made up for the test."""

import json
import tempfile
from xml.etree import ElementTree

from thermofeed.plans import blocks
from thermofeed.sources.csv import csv_scan, csv_sink


def bodies(spark, data_dir, table, parse):
    for r in spark.read.parquet(f"{data_dir}/{table}.parquet").select("doc_id", "body").collect():
        try:
            yield r.doc_id, parse(r.body)
        except (ValueError, ElementTree.ParseError):
            yield r.doc_id, None


def pets_of(doc):
    """The pets of a valid document: an object whose pets are a list or absent, with whole-number birth years."""
    pets = doc.get("pets") or [] if isinstance(doc, dict) else None
    good = isinstance(pets, list) and all(p is None or p.get("birthYear") is None or type(p["birthYear"]) is int for p in pets)
    return pets if good else None


def test_json_jobs(spark, data_dir):
    want = {i: pets_of(doc) for i, doc in bodies(spark, data_dir, "pet_feeds", json.loads)}
    got = {r.doc_id: r for r in blocks.json_parse_job(spark, data_dir).collect()}
    assert {i: r.valid for i, r in got.items()} == {i: p is not None for i, p in want.items()}
    assert all(got[i].pets == len(p) for i, p in want.items() if p is not None)
    pets = {(i, j): p for i, found in want.items() for j, p in enumerate(found or []) if p is not None}
    assert {(r.doc_id, r.pet_index): r.pet.name for r in blocks.json_unnest_job(spark, data_dir).collect()} == \
        {k: p.get("name") for k, p in pets.items()}
    foods = {k: ", ".join(str(f) for f in p.get("favFoods") or [] if f is not None) for k, p in pets.items()}
    assert {(r.doc_id, r.pet_index): r.fav_foods for r in blocks.array_to_string_job(spark, data_dir).collect()} == foods


def test_xml_jobs(spark, data_dir):
    roots = dict(bodies(spark, data_dir, "nutrition_feeds", ElementTree.fromstring))
    got = {r.doc_id: (r.valid, r.foods) for r in blocks.xml_parse_job(spark, data_dir).collect()}
    assert got == {i: (root is not None, 0 if root is None else len(root.findall("food"))) for i, root in roots.items()}
    foods = {(i, j): f for i, root in roots.items() if root is not None for j, f in enumerate(root.findall("food"))}

    def text(path):
        return {k: None if f.find(path) is None else f.find(path).text or "" for k, f in foods.items()}

    for job, column, want in ((blocks.xml_element_text_job, "name", text("name")), (blocks.xml_optional_child_job, "vitamin_a", text("vitamins/a")),
                              (blocks.xml_attribute_job, "calories_total", {k: None if f.find("calories") is None else f.find("calories").get("total")
                                                                             for k, f in foods.items()})):
        assert {(r.doc_id, r.food_index): r[column] for r in job(spark, data_dir).collect()} == want
    assert blocks.xml_unnest_job(spark, data_dir).count() == len(foods)


def test_csv_round_trip_keeps_every_field(spark):
    rows = [("a,b", 1), ('say "hi"', 2), ("two\nlines", 3), (" padded ", 4), (None, 5)]
    df = spark.createDataFrame(rows, "label string, n int")
    path = tempfile.mkdtemp() + "/csv"
    csv_sink(df.repartition(3), path)
    assert sorted(map(tuple, csv_scan(spark, path, df.schema).collect()), key=lambda r: r[1]) == rows


def test_written_lines_do_not_depend_on_partitions(spark, data_dir):
    lines = [r.line for r in blocks.csv_sink_job(spark, data_dir).collect()]
    assert lines.count("id,room_id,noted_date,temp,out_in") == 1
    assert len(lines) == 1 + blocks.csv_scan_job(spark, data_dir).count()

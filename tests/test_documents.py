"""Strict checks of document texts. The malformed documents are made up for the test."""

import gzip
import json
from xml.etree import ElementTree

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from thermofeed.plans.feeds import parse_nutrition_documents, parse_pet_documents, pet_rows
from thermofeed.sources.documents import SCAN_TASKS, document_scan

JSON = ['{"pets": []}', ' {"pets": null} ', '{"pets": [{"name": "a"}]} {"pets": []}', '{"pets": []} }', '{"pets": []}, {"pets": []}', '{"pets": [}',
        '{"pets":[{"name":"a"}]}],"x":[{}', '{}],"only":[{"pets":[{"name":"forged"}]}', '{}]} {}', '{}]] {}', '{}],[{}', '{}]}',
        '{"pets": []', "{'pets': []}", "", "[]", "null", '{"pets": [{"birthYear": 3}]}', '{"pets": []}]', '{}']
XML = ["<m><food/></m>", "<m><food/></m><m></m>", "<m><food/></m>junk</m>", "<m><food></m>", '<!DOCTYPE m><m><food/></m>', "\ufeff<m><food/></m>",
       "<m><food/></m><?done now?>", "<m><food/></m><!-- end -->\n", "", "text", '<?xml version="1.0" encoding="UTF-8"?><m a="1"><food/></m>', "<m a=1/>"]


def strict(parse, text):
    try:
        return parse(text)
    except (ValueError, ElementTree.ParseError):
        return None


def test_json_documents_hold_one_value(spark):
    feeds = spark.createDataFrame(list(enumerate(JSON)), "doc_id long, body string")
    parsed = parse_pet_documents(feeds)
    got = {r.doc_id: r.valid for r in parsed.select("doc_id", "valid").collect()}
    assert got == {i: isinstance(strict(json.loads, t), dict) for i, t in enumerate(JSON)}
    assert [r.doc_id for r in pet_rows(parsed).collect()] == [JSON.index('{"pets": [{"birthYear": 3}]}')]


PIECES = ['{', '}', '[', ']', ',', ':', ' ', '"a"', '"only"', '"pets"', '{}', '[]', '{"pets":[]}', '-', '0', '12', '1.50', '-0.5e3', '01.5', '"1.5\\""', 'null', '.5']


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=7).map("".join), min_size=60, max_size=60))
def test_json_validity_agrees_with_a_strict_parser(spark, inner):
    texts = inner + ['{"x":' + t + "}" for t in inner] + ["{}" + t + "{}" for t in inner]
    feeds = spark.createDataFrame(list(enumerate(texts)), "doc_id long, body string")
    want = {i for i, t in enumerate(texts) if isinstance(d := strict(json.loads, t), dict) and isinstance(d.get("pets", []), list | None)}
    assert {r.doc_id for r in parse_pet_documents(feeds).filter("valid").select("doc_id").collect()} == want


def test_numbers_among_foods_keep_their_spelling(spark):
    # A made-up pet whose foods are numbers in several spellings, beside texts that look like them.
    body = r'''{"pets": [{"name": "x 1.50, \" 2.0", "photo": 0.10, "birthYear": 7, "favFoods": [1.50, -2e3 , 10, "3.0", 1.0E+2,
        "a\\", 4.00]}]}'''
    parsed = parse_pet_documents(spark.createDataFrame([(1, body), (2, body.replace("7", "7.0"))], "doc_id long, body string"))
    rows = pet_rows(parsed).collect()
    assert [(r.doc_id, r.name, r.photo, r.fav_foods) for r in rows] == [(1, 'x 1.50, " 2.0', "0.10", "1.50, -2e3, 10, 3.0, 1.0E+2, a\\, 4.00")]


@pytest.mark.parametrize("text", XML)
def test_xml_documents_are_well_formed(spark, text):
    valid = parse_nutrition_documents(spark.createDataFrame([(1, text)], "doc_id long, body string")).first().valid
    assert valid == (strict(ElementTree.fromstring, text.encode()) is not None)


def test_small_files_share_tasks_and_need_no_text_reader(spark, tmp_path, capsys):
    # Made-up files, one of them with bytes that are no valid text.
    want = {f"{i}.txt": f"text {i}\r\n".encode() for i in range(SCAN_TASKS + 50)} | {"odd.txt": b"x\xff\n"}
    for name, body in want.items():
        (tmp_path / name).write_bytes(body)

    def scanned():
        rows = document_scan(spark, str(tmp_path)).selectExpr("path", "cast(body as binary) as body").collect()
        return {r.path.rsplit("/", 1)[1]: bytes(r.body) for r in rows}

    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # one file a task
    try:
        docs = document_scan(spark, str(tmp_path))
        assert docs.rdd.getNumPartitions() == SCAN_TASKS
        docs.explain()
        assert "FileScan text" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert scanned() == want
    (tmp_path / "packed.TXT.GZ").write_bytes(gzip.compress(b"packed text"))
    assert scanned() == want | {"packed.TXT.GZ": b"packed text"}

"""Export ingestion against a brute-force parse with Python's csv module, and CSV output."""

import csv
import glob
import re
import tempfile
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from thermofeed.plans import exports
from thermofeed.sources.csv import csv_lines, csv_scan, csv_sink, write_csv_text

NAMES = {"id": "id", "room_id/id": "room_id", "noted_date": "noted_date", "temp": "temp", "out/in": "out_in"}
DATE = re.compile(r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})$")


def _valid_date(text):
    import datetime as dt

    m = DATE.match(text)
    if not m:
        return False
    d, mo, y, h, mi = map(int, m.groups())
    try:
        dt.datetime(y, mo, d, h, mi)
        return True
    except ValueError:
        return False


def _brute(data_dir):
    t = pq.read_table(f"{data_dir}/iot_exports.parquet").to_pydict()
    rows, report = [], []
    for eid, name, body in zip(t["export_id"], t["file_name"], t["body"]):
        lines = [l for l in re.split(r"\r?\n", body) if l != ""]
        parsed = list(csv.reader(lines))
        header = parsed[0] if parsed else []
        data = parsed[1:]
        reason = None
        if any(n not in header for n in NAMES):
            reason = "missing_column"
        else:
            pos = {NAMES[n]: header.index(n) for n in NAMES}

            def get(r, c):
                v = r[pos[c]] if pos[c] < len(r) else None
                return None if v in (None, "", "NA") else v

            if any(len(r) != len(header) for r in data):
                reason = "field_count"
            elif any(get(r, "noted_date") is not None and not _valid_date(get(r, "noted_date")) for r in data):
                reason = "bad_date"
            elif any(get(r, "temp") is not None and not re.fullmatch(r"[+-]?\d+", get(r, "temp")) for r in data):
                reason = "bad_temp"
            if reason is None:
                for r in data:
                    temp = get(r, "temp")
                    rows.append((eid, get(r, "id"), get(r, "room_id"), get(r, "noted_date"),
                                 None if temp is None else int(temp), get(r, "out_in")))
        report.append((eid, name, "accepted" if reason is None else "rejected", reason, len(data)))
    return rows, report


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_ingest_matches_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    rows, report = _brute(d)
    assert Counter(tuple(r) for r in exports.ingest_sensor_exports_job(spark, d).collect()) == Counter(rows)
    assert Counter(tuple(r) for r in exports.export_file_report_job(spark, d).collect()) == Counter(report)


def test_combine_keeps_every_row(spark, data_dir):
    combined = exports.combine_reading_sources_job(spark, data_dir)
    readings = spark.read.parquet(f"{data_dir}/iot_readings.parquet").count()
    assert combined.count() == readings + len(_brute(data_dir)[0])


def _files(spark, bodies):
    rows = [(i + 1, f"f{i}.csv", None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "export_id bigint, file_name string, exported_at timestamp, body string")


def test_export_edge_cases(spark):
    from thermofeed.sources.exports import export_report, export_rows, parse_export_files

    bodies = [
        'temp,"out/in",id,noted_date,room_id/id,sensor_fw\r\n30,In,a,3-2-2018 9:05,"Room 1, annex",v2\r\n,NA,b,,x,v2\r\n\r\n',
        "id,room_id/id,noted_date,out/in\nc,R,01-01-2018 00:00,In\n",
        "id,room_id/id,noted_date,temp,out/in\nd,R,31-02-2018 10:00,20,In\n",
        "id,room_id/id,noted_date,temp,out/in\ne,R,01-01-2018 00:00,2.5,In\n",
        "id,room_id/id,noted_date,temp,out/in\nf,R,01-01-2018 00:00,20\ng,R,bad,1.5,In\n",
        '"id",room_id/id,noted_date,temp,out/in\n"q""r",R,01-01-2018 00:00,-3,In\n',
    ]
    parsed = parse_export_files(_files(spark, bodies))
    report = sorted((r.export_id, r.status, r.reason, r.data_lines) for r in export_report(parsed).collect())
    assert report == [(1, "accepted", None, 2), (2, "rejected", "missing_column", 1), (3, "rejected", "bad_date", 1),
                      (4, "rejected", "bad_temp", 1), (5, "rejected", "field_count", 2), (6, "accepted", None, 1)]
    rows = sorted(tuple(r) for r in export_rows(parsed).collect())
    assert rows == [(1, "a", "Room 1, annex", "3-2-2018 9:05", 30, "In"), (1, "b", "x", None, None, None),
                    (6, 'q"r', "R", "01-01-2018 00:00", -3, "In")]


def test_csv_lines_quote_only_when_needed(spark):
    df = spark.createDataFrame([("A, b ", " cup", "", None, 'q"r')], "a string, b string, c string, d string, e string")
    lines = {r.line: r.is_header for r in csv_lines(df).collect()}
    assert lines == {"a,b,c,d,e": True, '"A, b ", cup,,,"q""r"': False}


def test_csv_lines_of_empty_table_is_header_only(spark):
    df = spark.createDataFrame([], "id string, temp bigint")
    assert [tuple(r) for r in csv_lines(df).collect()] == [("id,temp", True)]


def test_each_file_is_split_once(spark, data_dir):
    from thermofeed.sources.exports import FIELD_SEPARATOR, export_report, export_rows, parse_export_files

    parsed = parse_export_files(spark.read.parquet(f"{data_dir}/iot_exports.parquet"))
    for df in (export_rows(parsed), export_report(parsed)):
        # One split of the header line and one of the data lines.
        assert df._jdf.queryExecution().executedPlan().toString().count(FIELD_SEPARATOR) == 2


def _csv_folder(**files):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(text)
    return folder


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("text", ['id,temp,room\n"x, y",20,NA\nz,,R\n', 'room,id,temp\nNA,"x, y",20\nR,z,\n',
                                  ',temp,sensor fw,room,id\n0,20,1.5,NA,"x, y"\n1,,,R,z\n'])
def test_csv_scan_binds_by_header_in_any_order(spark, text, multi_line):
    rows = csv_scan(spark, _csv_folder(a=text), "id string, temp bigint, room string", ("NA",), multi_line)
    assert rows.columns == ["id", "temp", "room"]
    assert sorted(map(tuple, rows.collect())) == [("x, y", 20, None), ("z", None, "R")]
    assert rows.filter("id = 'z'").select("room").first().room == "R"


def test_csv_scan_fails_without_a_declared_column(spark):
    for header in ("id,room", "id,temp,temp", "ID,Temp,room"):
        with pytest.raises(ValueError, match="temp"):
            csv_scan(spark, _csv_folder(a=f"{header}\nx,1,2\n"), "id string, temp bigint")
    # Two files that order their columns differently are never read by position.
    with pytest.raises(Exception, match="header"):
        csv_scan(spark, _csv_folder(a="id,temp\nx,1\n", b="temp,id\n2,y\n"), "id string, temp bigint").collect()


def test_quoted_fields_may_hold_line_breaks(spark):
    from thermofeed.sources.exports import export_report, export_rows, parse_export_files

    header = "id,room_id/id,noted_date,temp,out/in"
    bodies = [header + '\r\na,"Room ""1"",\r\nannex",01-01-2018 00:00,20,In\r\n\r\n"b\n",R,,,Out',
              header + '\nc,an " open quote,01-01-2018 00:00,20,In\nd,R,,,In\n']
    parsed = parse_export_files(_files(spark, bodies))
    assert sorted(tuple(r) for r in export_rows(parsed.filter("export_id = 1")).collect()) == [
        (1, "a", 'Room "1",\r\nannex', "01-01-2018 00:00", 20, "In"), (1, "b\n", "R", None, None, "Out")]
    assert {r.export_id: r.data_lines for r in export_report(parsed).collect()} == {1: 2, 2: 2}


def test_csv_output_replaces_its_target(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    for name in ("first", "second"):
        rows = spark.createDataFrame([(name,)], "a string")
        write_csv_text(csv_lines(rows), f"{root}/text")
        assert sorted(r.value for r in spark.read.text(f"{root}/text").collect()) == ["a", name]
        csv_sink(rows, f"{root}/table/")
        # A plain reader needs nothing but the path.
        assert pd.concat(map(pd.read_csv, glob.glob(f"{root}/table/*.csv")))["a"].tolist() == [name]
    assert spark.read.csv(f"{root}/table.replaced/*", header=True).first().a == "first"


def test_csv_output_leaves_other_folders_alone(spark):
    folder = _csv_folder(notes="kept")
    with pytest.raises(FileExistsError):
        csv_sink(spark.range(1), folder)
    assert open(f"{folder}/notes.csv").read() == "kept"

"""Runs from the export files against a plain replay in Python, and readings from CSV files."""

import datetime as dt
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from tests.test_exports import _brute
from thermofeed.plans import csv_loads, loads


def _cutoff(load_date, requested_at):
    if load_date is None:
        return requested_at.date() - dt.timedelta(days=1)
    try:
        return dt.datetime.strptime(load_date, "%Y-%m-%d").date() if len(load_date) == 10 else None
    except ValueError:
        return None


def _replay(data_dir):
    files = pq.read_table(f"{data_dir}/iot_exports.parquet", columns=["export_id", "exported_at"]).to_pydict()
    exported_at = dict(zip(files["export_id"], files["exported_at"]))
    rows = [(exported_at[r[0]], (r[1], r[2], r[3] and dt.datetime.strptime(r[3], "%d-%m-%Y %H:%M").date(), r[4], r[5]))
            for r in _brute(data_dir)[0]]
    requests = pq.read_table(f"{data_dir}/load_requests.parquet").to_pylist()
    target = {}
    for request in sorted(requests, key=lambda r: r["run_id"]):
        cutoff = _cutoff(request["load_date"], request["requested_at"])
        if cutoff is None:
            continue
        indoor = [r for at, r in rows if at <= request["requested_at"] and r[4] == "In" and r[3] is not None]
        if indoor:
            low, high = np.percentile([r[3] for r in indoor], [5, 95])
            for r in indoor:
                if low <= r[3] <= high and r[2] and r[2] >= cutoff:
                    target.setdefault(r, request["run_id"])
    return {(*r, run_id) for r, run_id in target.items()}


def test_requests_match_a_plain_replay(spark, data_dir):
    want = _replay(data_dir)
    got = [tuple(r) for r in csv_loads.scheduled_csv_etl_job(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want


EXPORTED = "exported_at timestamp_ntz, id string, room_id string, noted_date string, temp bigint, out_in string"


def test_a_repeated_run_adds_nothing_and_later_files_wait(spark):
    early, late = dt.datetime(2018, 11, 2, 8), dt.datetime(2018, 11, 3, 8)
    exported = spark.createDataFrame([
        (early, "a", "R", "01-11-2018 10:00", 20, "In"), (early, "a", "R", "01-11-2018 11:00", 20, "In"),
        (early, "b", "R", "01-10-2018 10:00", 20, "In"), (early, "c", None, None, 20, "In"),
        (late, "d", "R", "02-11-2018 10:00", 20, "In"), (None, "e", "R", "02-11-2018 10:00", 20, "In")], EXPORTED)
    root = tempfile.mkdtemp(prefix="runs-")

    def run(run_id, at):
        return sorted((r.id, r.run_id) for r in csv_loads.run_csv_load(exported, root, run_id, at).read().collect())

    assert run(1, early) == run(2, early) == [("a", 1)]
    assert run(3, late) == [("a", 1), ("d", 3)]
    assert sorted(r.id for r in loads.history_table(spark, f"{root}/history").read().collect()) == ["a", "a", "b", "c", "d"]


def test_scheduled_load_starts_from_a_csv_file(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "readings.csv")
    with open(path, "w") as f:
        f.write('id,room_id/id,noted_date,temp,out/in\na,"Room 1, annex",01-11-2018 10:00,20,In\nb,R,01-11-2018 10:00,NA,In\n')
    target = loads.scheduled_load(spark, path, tempfile.mkdtemp(prefix="runs-"), "2018-11-01")
    assert [tuple(r) for r in target.read().collect()] == [("a", "Room 1, annex", dt.date(2018, 11, 1), 20, "In")]

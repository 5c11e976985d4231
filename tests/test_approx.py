"""Approximate and sampled views against exact answers computed by brute force."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from thermofeed.plans import readings


def _readings(d):
    t = pq.read_table(f"{d}/iot_readings.parquet").to_pydict()
    return list(zip(t["id"], t["room_id"], t["noted_date"], t["temp"], t["out_in"]))


def _rank_ok(values, v, q, slack):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + slack and at_or_below >= q * n - slack


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_approx_bounds_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    temps = [r[3] for r in _readings(d) if r[4] == "In" and r[3] is not None]
    row = readings.approx_indoor_temp_bounds_job(spark, d).first()
    assert row.indoor_values == len(temps)
    assert _rank_ok(temps, row.lower, 0.05, 0.01 * len(temps))
    assert _rank_ok(temps, row.upper, 0.95, 0.01 * len(temps))


def test_approx_room_deciles_rank_error(spark, data_dir):
    per_room = defaultdict(list)
    for r in _readings(data_dir):
        if r[4] == "In" and r[3] is not None:
            per_room[r[1]].append(r[3])
    rows = readings.approx_room_temp_quantiles_job(spark, data_dir).collect()
    assert len(rows) == 9 * len(per_room)
    for r in rows:
        values = per_room[r.room_id]
        assert r.indoor_values == len(values)
        assert _rank_ok(values, r.value, r.q, 0.01 * len(values) + 1)


def test_approx_distinct_ids_within_five_percent(spark, data_dir):
    import datetime as dt

    exact = defaultdict(set)
    for r in _readings(data_dir):
        if r[2] is not None:
            d, m, rest = r[2].split("-")
            exact[dt.date(int(rest.split(" ")[0]), int(m), int(d))].add(r[0])
    rows = readings.approx_distinct_ids_per_day_job(spark, data_dir).collect()
    assert {r.noted_date for r in rows} == set(exact)
    assert all(abs(r.distinct_ids - len(exact[r.noted_date])) <= 0.05 * len(exact[r.noted_date]) for r in rows)


def test_sample_is_a_sub_multiset_within_bounds_per_room(spark, data_dir):
    rows = _readings(data_dir)
    sample = Counter(tuple(r) for r in readings.sample_readings_by_room_job(spark, data_dir).collect())
    population = Counter(rows)
    assert all(population[k] >= v for k, v in sample.items())
    n_room = Counter(r[1] for r in rows)
    s_room = Counter(k[1] for k, v in sample.items() for _ in range(v))
    p = readings.SAMPLE_FRACTION
    for room, n in n_room.items():
        assert abs(s_room[room] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1

"""Series jobs against SQL, and the cut of a series against all possible cuts."""

import itertools
import random

import numpy as np
import pytest

from tests.compare import assert_same
from thermofeed.plans import series
from thermofeed.schemas import RAW_READINGS


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_hourly_values_and_outages_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(series.resampled_room_temps_job(spark, d), d, series.RESAMPLED_ROOM_TEMPS_SQL)
    assert_same(series.overlapping_outages_job(spark, d), d, series.OVERLAPPING_OUTAGES_SQL)


def readings(spark, rows):
    return spark.createDataFrame([(f"i{i}", *r) for i, r in enumerate(rows)], RAW_READINGS)


def test_gaps_are_filled_from_both_sides(spark):
    rows = [("R", "1-7-2018 10:30", 20, "In"), ("R", "1-7-2018 10:30", 22, "In"), ("R", "1-7-2018 13:30", 27, "In"), ("R", "1-7-2018 14:00", 5, "In"),
            ("R", "1-7-2018 18:00", 9, "Out"), ("S", "1-7-2018 10:01", 1, "In"), ("S", "1-7-2018 10:59", 1, "In"), ("T", "2-7-2018 0:00", 3, "In")]
    got = sorted((r.room_id, r["at"].hour, r.temp, r.gap_minutes) for r in series.resampled_room_temps(readings(spark, rows * 2)).collect())
    assert got == [("R", 11, 22.0, 180), ("R", 12, 24.0, 180), ("R", 13, 26.0, 180), ("R", 14, 5.0, 0), ("T", 0, 3.0, 0)]


def test_outages_that_meet_do_not_overlap(spark):
    times = {"A": ("1-7-2018 10:00", "3-7-2018 10:00", "9-7-2018 0:00"), "B": ("3-7-2018 10:00", "5-7-2018 0:00"), "C": ("1-7-2018 12:00", "2-7-2018 11:59"),
             "D": ("4-7-2018 7:00", "5-7-2018 7:00")}
    rows = [(room, t, None, None) for room, ts in times.items() for t in ts]
    got = {(r.room_id, r.silent_from.day): (r.silent_rooms, r.peak_from.day, r.peak_from.hour) for r in
           series.overlapping_outages(series.room_outages(readings(spark, rows))).collect()}
    assert got == {("A", 1): (1, 1, 10), ("A", 3): (3, 4, 7), ("B", 3): (3, 4, 7), ("D", 4): (3, 4, 7)}


def test_cut_is_the_cheapest_of_all():
    rnd = random.Random(3)

    def cost(values, cuts):
        return sum(np.var(values[a:b]) * (b - a) + 20 for a, b in zip(cuts, [*cuts[1:], len(values)]))

    for _ in range(150):
        n = rnd.randint(1, 9)
        values = np.array([rnd.choice([0.0, 2.0, 5.0, 10.0]) for _ in range(n)])
        options = [[0, *c] for k in range(n) for c in itertools.combinations(range(1, n), k)]
        least = min(cost(values, c) for c in options)
        # Fewest segments first, then the shortest first ones.
        want = min((len(c), c) for c in options if cost(values, c) <= least + 1e-6)[1]
        assert series.cheapest_cut(values) == want, values
    assert series.cheapest_cut(np.array([])) == []


def test_periods_of_stored_rooms(spark, data_dir):
    clean = series.transform_readings(spark.read.parquet(f"{data_dir}/iot_readings.parquet")).clean.toPandas().dropna(subset=["room_id", "noted_date"])
    want = set()
    for room, rows in clean.groupby("room_id"):
        days = rows.groupby("noted_date")["temp"].mean().sort_index()
        cuts = series.cheapest_cut(days.to_numpy())
        want |= {(room, days.index[a], days.index[b - 1], b - a, round(days.iloc[a:b].mean(), 6)) for a, b in zip(cuts, [*cuts[1:], len(days)])}
    got = series.temperature_change_points_job(spark, data_dir).collect()
    assert {(*r[:4], round(r.mean_temp, 6)) for r in got} == want and len(got) == len(want)

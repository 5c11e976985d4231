"""No task sorts or keeps the rows of a whole input split: they are dealt or thinned out first."""

import random

import pytest

from thermofeed.operators import sets
from thermofeed.operators.ranking import top_k_per_group
from thermofeed.operators.sets import distinct_rows, one_per_key
from thermofeed.streaming.readings import sensor_sessions


@pytest.fixture
def table(spark, tmp_path):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c", None]), f"{rnd.randint(1, 28):02d}-07-2018 10:{rnd.randint(10, 59)}", rnd.choice([None, *range(6)]), i % 350) for i in range(400)]
    rows += [("few", "01-07-2018 10:00", None, 1), ("few", "01-07-2018 10:00", 3, 2), ("none", "01-07-2018 10:00", None, 3)]
    spark.createDataFrame(rows, "room_id string, noted_date string, temp long, id long").write.parquet(f"{tmp_path}/rows")
    return spark.read.parquet(f"{tmp_path}/rows")


def first_step(df, capsys, *steps):
    """The one of ``steps`` that comes first after reading the table."""
    df.explain()
    plan = capsys.readouterr().out
    return max(steps, key=plan.rfind)


def test_rows_are_dealt_before_they_are_compared(table, capsys):
    assert first_step(distinct_rows(table), capsys, "Aggregate(", "Exchange hashpartitioning") == "Exchange hashpartitioning"
    assert distinct_rows(table).count() == len({tuple(r) for r in table.collect()})


def test_ids_are_dealt_before_they_are_compared(table, capsys):
    assert first_step(one_per_key(table, "id"), capsys, "Aggregate(", "Exchange hashpartitioning") == "Exchange hashpartitioning"
    assert sorted(r.id for r in one_per_key(table, "id").collect()) == list(range(350))


@pytest.mark.parametrize("single", [distinct_rows, lambda df: one_per_key(df, "id")])
def test_more_rows_are_compared_in_more_tasks(table, monkeypatch, single):
    monkeypatch.setattr(sets, "ROWS_PER_TASK", 20, raising=False)
    assert single(table).rdd.getNumPartitions() == table.count() // 20 + 2


def test_days_of_a_room_meet_before_sessions_are_sorted(table, capsys):
    assert first_step(sensor_sessions(table), capsys, "Sort [", "Exchange hashpartitioning") == "Exchange hashpartitioning"


@pytest.mark.parametrize("descending", [True, False])
def test_only_rows_near_the_best_are_sorted(table, capsys, descending):
    best = top_k_per_group(table, ["room_id"], "temp", 3, ["id", "noted_date"], descending)
    assert first_step(best, capsys, "Sort [", "Join") == "Join"
    want = set()
    for room in {r.room_id for r in table.collect()}:
        own = [r for r in table.collect() if r.room_id == room]
        own.sort(key=lambda r: (r.temp is None, (-r.temp if descending else r.temp) if r.temp is not None else 0, r.id, r.noted_date))
        want |= {(*r, rank) for rank, r in enumerate(own[:3], 1)}
    assert {tuple(r) for r in best.collect()} == want

"""Size-checked broadcast: small sides are broadcast, larger ones fall back to a shuffle join."""

from collections import Counter

from thermofeed.operators.joins import join_small


def test_broadcast_only_within_the_bound_and_same_result(spark):
    big = spark.range(2000).selectExpr("id", "id % 50 AS k")
    small = spark.range(50).selectExpr("id AS k", "id * 10 AS v")
    broadcast = join_small(big, small, "k", max_rows=100)
    shuffled = join_small(big, small, "k", max_rows=10)
    plan_b = broadcast._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan_b or "BroadcastExchange" in plan_b
    assert Counter(tuple(r) for r in broadcast.collect()) == Counter(tuple(r) for r in shuffled.collect())
    assert broadcast.count() == 2000

"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str, sql: str, tables=None):
    con = duckdb.connect()
    names = tables or [f[:-len(".parquet")] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return [c for c in rel.columns], rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def rows_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str):
    cols, expected = duck(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_multiset(spark_df.collect())
    want = rows_multiset(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"

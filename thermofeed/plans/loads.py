"""Full and incremental loads of the clean readings into stored targets.

* The full load replaces the history table with the current clean table.
* The incremental load adds clean rows dated on or after a cutoff to the
  stored increment, keeping one copy of rows equal in every column. Stored
  rows older than the cutoff stay. It is not an upsert: the same id with
  another temperature is a second row.

Both read one clean table computed once per run. The increment is
partitioned by date; a load reads only the partitions since its cutoff and
appends just the rows not stored yet, so a stopped load is finished by
running it again and a repeated load changes nothing. The target is never
overwritten while it is being read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofeed.functions.dates import as_date, default_load_date, parse_iso_date_strict, resolve_cutoff
from thermofeed.operators.sets import distinct_rows, rows_not_in
from thermofeed.plans.readings import increment_candidates, run_transform, transform_readings
from thermofeed.schemas import CLEAN_READINGS, READING_COLUMNS
from thermofeed.session import work_dir
from thermofeed.sources.store import VersionedTable
from thermofeed.sources.tables import read_readings, read_table

# Cutoff used by the jobs that replay the stored example runs.
EXAMPLE_LOAD_DATE = dt.date(2018, 11, 1)


def history_table(spark: SparkSession, root: str) -> VersionedTable:
    """The history target under ``root``: one unpartitioned table, replaced whole by each full load."""
    return VersionedTable(spark, root, CLEAN_READINGS, partition_by=None)


def increment_table(spark: SparkSession, root: str) -> VersionedTable:
    """The incremental target under ``root``, partitioned by reading date."""
    return VersionedTable(spark, root, CLEAN_READINGS, partition_by="noted_date")


def typed_store_rows(store: DataFrame) -> DataFrame:
    """Stored increment rows with their ISO text dates read as dates."""
    return store.select("id", "room_id", parse_iso_date_strict("noted_date").alias("noted_date"),
                        "temp", "out_in")


def load_full_history(clean: DataFrame, history: VersionedTable) -> int:
    """Replace the history with ``clean``; returns the published version."""
    return history.replace(clean.select(*READING_COLUMNS), note="full load")


def rows_to_add(clean: DataFrame, target: VersionedTable, load_date, until=None) -> DataFrame:
    """Distinct clean rows since the cutoff that the target does not hold yet.

    Rows with equal columns have equal dates, so only target partitions on or
    after the cutoff are compared; the rest are pruned from the scan. With
    ``until`` only dates before it are considered (the caller knows the
    target already holds every clean row from there on).
    """
    cutoff = as_date(load_date)
    in_range = F.col("noted_date") >= F.lit(cutoff)
    if until is not None:
        in_range = in_range & (F.col("noted_date") < F.lit(as_date(until)))
    new = clean.select(*READING_COLUMNS).filter(in_range)
    stored = target.read().filter(in_range)
    return rows_not_in(new, stored, READING_COLUMNS)


def load_incremental(clean: DataFrame, target: VersionedTable, load_date=None,
                     today: dt.date | None = None, until=None, count_rows: bool = False) -> int | None:
    """Append the new rows since ``load_date`` (default: the day before ``today``).

    A missing target counts as empty and is created even when nothing is
    added. With ``count_rows`` the rows to add are counted first and the
    number is returned (a second pass over them); otherwise they are written
    in one pass and None is returned. ``until`` is for callers that know the
    target already holds every clean row dated from it on.
    """
    cutoff = as_date(load_date) if load_date is not None else default_load_date(today)
    add = rows_to_add(clean, target, cutoff, until)
    note = f"incremental load since {cutoff.isoformat()}"
    if not count_rows:
        target.append(add, note=note)
        return None
    # Count and write read the same file listing of the target, taken when
    # ``add`` was built, so both see the state before this load.
    n = add.count()
    if n or target.current_version() is None:
        target.append(add, note=note)
    return n


def import_stored_increment(store: DataFrame, target: VersionedTable, repair: bool = True) -> int:
    """Publish stored increment rows as a new version of ``target``.

    With ``repair`` the whole-row repeats an early load left are removed. The
    new version becomes visible only when completely written, so an
    interrupted rewrite loses nothing.
    """
    rows = typed_store_rows(store)
    return target.replace(distinct_rows(rows) if repair else rows, note="import stored increment")


def clean_table(spark: SparkSession, data_dir: str, out_dir: str, rankings: bool = False) -> DataFrame:
    """Run the transform once (validated, written) and read its clean table back.

    With ``rankings`` the hottest and coldest tables are written beside it.
    """
    paths = run_transform(spark, read_readings(spark, data_dir), out_dir, rankings)
    return spark.read.schema(CLEAN_READINGS).parquet(paths["clean"])


def seeded_increment(spark: SparkSession, data_dir: str, out_dir: str) -> VersionedTable:
    """The increment target as earlier runs left it, adopted from ``increment_store``."""
    target = increment_table(spark, f"{out_dir}/increment")
    import_stored_increment(read_table(spark, data_dir, "increment_store"), target)
    return target


# -- jobs ------------------------------------------------------------------

def increment_candidates_job(spark: SparkSession, data_dir: str,
                             load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    """Clean readings dated on or after the example cutoff: the rows a load would add."""
    clean = transform_readings(read_readings(spark, data_dir)).clean
    return increment_candidates(clean, as_date(load_date)).select(*READING_COLUMNS)


def load_full_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table after a full load from the current clean readings."""
    out = work_dir(spark, "load_full_history")
    clean = clean_table(spark, data_dir, out)
    history = history_table(spark, f"{out}/history")
    load_full_history(clean, history)
    return history.read()


def load_incremental_job(spark: SparkSession, data_dir: str, load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    """The incremental target after one load with the example cutoff."""
    out = work_dir(spark, "load_incremental")
    clean = clean_table(spark, data_dir, out)
    target = seeded_increment(spark, data_dir, out)
    load_incremental(clean, target, load_date)
    return target.read()


def readings_etl(spark: SparkSession, data_dir: str, out: str, load_date=EXAMPLE_LOAD_DATE) -> VersionedTable:
    """Transform once, then the full load and the incremental load from that clean table.

    Writes ``clean``, ``hottest``, ``coldest``, ``history`` and ``increment``
    under ``out``; a bad reading time fails the run before anything is
    written. Returns the incremental target.
    """
    clean = clean_table(spark, data_dir, out, rankings=True)
    load_full_history(clean, history_table(spark, f"{out}/history"))
    target = seeded_increment(spark, data_dir, out)
    load_incremental(clean, target, load_date)
    return target


def readings_etl_job(spark: SparkSession, data_dir: str, load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    return readings_etl(spark, data_dir, work_dir(spark, "readings_etl"), load_date).read()


def repair_increment_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored increment rewritten without whole-row repeats and with typed dates."""
    out = work_dir(spark, "repair_increment_store")
    target = increment_table(spark, f"{out}/increment")
    import_stored_increment(read_table(spark, data_dir, "increment_store"), target, repair=False)
    # The repair reads the current version and publishes a new one.
    target.replace(distinct_rows(target.read()), note="remove repeats")
    return target.read()


def late_readings_missed_job(spark: SparkSession, data_dir: str, load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    """Distinct clean rows dated before the cutoff that the stored target lacks."""
    cutoff = as_date(load_date)
    clean = transform_readings(read_readings(spark, data_dir)).clean.select(*READING_COLUMNS)
    late = clean.filter(F.col("noted_date") < F.lit(cutoff))
    stored = typed_store_rows(read_table(spark, data_dir, "increment_store")) \
        .filter(F.col("noted_date") < F.lit(cutoff))
    return rows_not_in(late, stored, READING_COLUMNS)


def increment_rows_not_in_history_job(spark: SparkSession, data_dir: str,
                                      load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    """Rows of the increment after a load that the full history no longer holds."""
    out = work_dir(spark, "increment_rows_not_in_history")
    clean = clean_table(spark, data_dir, out)
    history = history_table(spark, f"{out}/history")
    load_full_history(clean, history)
    target = seeded_increment(spark, data_dir, out)
    load_incremental(clean, target, load_date)
    return rows_not_in(target.read(), history.read(), READING_COLUMNS)


def upsert_by_id(new: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per id: the best new row if the id has one, else the best stored row.

    Best means highest temp, then latest date, then smallest room. The choice
    is a ``min_by`` aggregate over an ordering key, so it is combined on the
    map side and an id repeated across many rows never gathers in one task.
    """
    both = new.select(*READING_COLUMNS, F.lit(0).alias("_src")) \
        .unionByName(stored.select(*READING_COLUMNS, F.lit(1).alias("_src")))
    order = F.struct(
        F.col("_src"),
        F.col("temp").isNull(), -F.col("temp"),
        F.col("noted_date").isNull(), -F.unix_date(F.col("noted_date")),
        F.col("room_id").isNull(), F.col("room_id"),
        F.col("out_in").isNull(), F.col("out_in"))
    best = both.groupBy("id").agg(F.min_by(F.struct(*READING_COLUMNS), order).alias("_best"))
    return best.select("_best.*")


def upsert_readings_by_id_job(spark: SparkSession, data_dir: str, load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    """The target keyed by reading id after merging the clean readings since the cutoff."""
    out = work_dir(spark, "upsert_readings_by_id")
    clean = clean_table(spark, data_dir, out)
    target = VersionedTable(spark, f"{out}/by_id", CLEAN_READINGS, partition_by=None)
    import_stored_increment(read_table(spark, data_dir, "increment_store"), target, repair=False)
    new = increment_candidates(clean, as_date(load_date))
    # The merged rows become a new version; the version being read stays intact.
    target.replace(upsert_by_id(new, target.read()), note="upsert by id")
    return target.read()


def backfill_date_range(clean: DataFrame, target: VersionedTable, from_date, to_date) -> int:
    """Replace the target's rows dated ``from_date`` to ``to_date`` (inclusive) by the clean rows of these dates.

    Clean rows equal in every column are added once; rows outside the range stay as
    they are. The result is published as a new version, so an interrupted run
    changes nothing and a second run gives the same table.
    """
    inside = F.col("noted_date").between(F.lit(as_date(from_date)), F.lit(as_date(to_date)))
    kept = target.read().filter(~F.coalesce(inside, F.lit(False)))
    new = distinct_rows(clean.select(*READING_COLUMNS).filter(inside))
    return target.replace(kept.unionByName(new), note=f"backfill {from_date} to {to_date}")


def backfill_date_range_job(spark: SparkSession, data_dir: str, from_date="2018-09-01", to_date="2018-09-30") -> DataFrame:
    """The incremental target after one past month was reloaded from the clean readings."""
    out = work_dir(spark, "backfill_date_range")
    target = increment_table(spark, f"{out}/increment")
    import_stored_increment(read_table(spark, data_dir, "increment_store"), target, repair=False)
    backfill_date_range(clean_table(spark, data_dir, out), target, from_date, to_date)
    return target.read()


def scheduled_load(spark: SparkSession, data_dir: str, target_dir: str, load_date=None, today: dt.date | None = None) -> VersionedTable:
    """One scheduled run on targets that last between runs, kept under ``target_dir``.

    Transforms the readings (with the hottest and coldest tables, in a new folder for
    the run), replaces the history, and adds the clean readings since ``load_date``
    (default: the day before ``today``) to the incremental target. Repeating a run
    adds nothing. Returns the incremental target.
    """
    clean = clean_table(spark, data_dir, f"{target_dir}/runs/{uuid.uuid4().hex}", rankings=True)
    load_full_history(clean, history_table(spark, f"{target_dir}/history"))
    target = increment_table(spark, f"{target_dir}/increment")
    load_incremental(clean, target, load_date, today)
    return target


def resolve_load_dates(requests: DataFrame) -> DataFrame:
    """Cutoff and validity of each load request."""
    cutoff = resolve_cutoff("load_date", "requested_at")
    return requests.select("run_id", cutoff.alias("cutoff"), cutoff.isNotNull().alias("valid"))


def resolve_load_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cutoff of every load request: its ISO date, the day before the request, or null."""
    return resolve_load_dates(read_table(spark, data_dir, "load_requests"))


REPLAY_SCHEMA = "run_id bigint, cutoff date, status string, rows_added bigint, target_rows bigint"


def replay_load_requests(spark: SparkSession, clean: DataFrame, target: VersionedTable,
                         requests: DataFrame) -> DataFrame:
    """Apply load requests in ``run_id`` order, one incremental load each.

    The requests form a small control table (one row per scheduled run); each
    accepted request is one distributed load writing the target. Rejected
    requests change nothing.

    ``clean`` is the same for every run, so after a load with cutoff c the
    target holds every clean row dated c or later. A later run therefore only
    compares the dates between its own cutoff and the earliest cutoff loaded
    so far, and a run whose cutoff is not earlier adds nothing.
    """
    plan = resolve_load_dates(requests).orderBy("run_id").collect()
    rows = target.read().count()
    reach = None
    report = []
    for r in plan:
        cutoff = r["cutoff"]
        if cutoff is None:
            report.append((r["run_id"], None, "rejected", 0, rows))
            continue
        added = 0
        if reach is None or cutoff < reach:
            added = load_incremental(clean, target, cutoff, until=reach, count_rows=True)
            reach = cutoff
        rows += added
        report.append((r["run_id"], cutoff, "loaded", added, rows))
    return spark.createDataFrame(report, REPLAY_SCHEMA)


def replay_load_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per load request after applying them all in run order."""
    out = work_dir(spark, "replay_load_requests")
    clean = clean_table(spark, data_dir, out)
    target = seeded_increment(spark, data_dir, out)
    report = replay_load_requests(spark, clean, target, read_table(spark, data_dir, "load_requests"))
    rejected = resolve_load_dates(read_table(spark, data_dir, "load_requests")).filter(~F.col("valid")) \
        .join(read_table(spark, data_dir, "load_requests").select("run_id", "load_date"), "run_id")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected_requests")
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


# -- expected results as DuckDB SQL (tables registered as views under their names) --

# Clean readings, and the stored increment with typed dates.
_CLEAN_SQL = """
parsed AS (
  SELECT id, room_id, CAST(strptime(noted_date, '%d-%m-%Y %H:%M') AS DATE) AS noted_date, temp, out_in
  FROM iot_readings),
indoor AS (SELECT * FROM parsed WHERE out_in = 'In'),
bounds AS (
  SELECT quantile_cont(temp, 0.05) AS lower, quantile_cont(temp, 0.95) AS upper
  FROM indoor WHERE temp IS NOT NULL),
clean AS (
  SELECT i.id, i.room_id, i.noted_date, i.temp, i.out_in
  FROM indoor i, bounds b WHERE i.temp >= b.lower AND i.temp <= b.upper),
stored AS (
  SELECT id, room_id, CAST(noted_date AS DATE) AS noted_date, temp, out_in FROM increment_store)"""

INCREMENT_CANDIDATES_SQL = f"""
WITH {_CLEAN_SQL}
SELECT * FROM clean WHERE noted_date >= DATE '2018-11-01'
"""

LOAD_FULL_HISTORY_SQL = f"""
WITH {_CLEAN_SQL}
SELECT * FROM clean
"""

LOAD_INCREMENTAL_SQL = f"""
WITH {_CLEAN_SQL}
SELECT * FROM stored
UNION
SELECT * FROM clean WHERE noted_date >= DATE '2018-11-01'
"""

BACKFILL_DATE_RANGE_SQL = f"""
WITH {_CLEAN_SQL}
SELECT * FROM stored WHERE NOT noted_date BETWEEN DATE '2018-09-01' AND DATE '2018-09-30'
UNION ALL
SELECT DISTINCT * FROM clean WHERE noted_date BETWEEN DATE '2018-09-01' AND DATE '2018-09-30'
"""

REPAIR_INCREMENT_STORE_SQL = f"""
WITH {_CLEAN_SQL}
SELECT DISTINCT * FROM stored
"""

LATE_READINGS_MISSED_SQL = f"""
WITH {_CLEAN_SQL}
SELECT * FROM clean WHERE noted_date < DATE '2018-11-01'
EXCEPT
SELECT * FROM stored
"""

INCREMENT_ROWS_NOT_IN_HISTORY_SQL = f"""
WITH {_CLEAN_SQL}
(SELECT * FROM stored UNION SELECT * FROM clean WHERE noted_date >= DATE '2018-11-01')
EXCEPT
SELECT * FROM clean
"""

UPSERT_READINGS_BY_ID_SQL = f"""
WITH {_CLEAN_SQL},
both_sides AS (
  SELECT *, 0 AS src FROM clean WHERE noted_date >= DATE '2018-11-01'
  UNION ALL
  SELECT *, 1 AS src FROM stored)
SELECT id, room_id, noted_date, temp, out_in FROM both_sides
QUALIFY row_number() OVER (PARTITION BY id ORDER BY src, temp DESC NULLS LAST, noted_date DESC NULLS LAST,
                           room_id ASC NULLS LAST, out_in ASC NULLS LAST) = 1
"""

RESOLVE_LOAD_DATES_SQL = """
SELECT run_id,
       CASE WHEN load_date IS NULL THEN CAST(requested_at AS DATE) - INTERVAL 1 DAY
            WHEN regexp_full_match(load_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(load_date, '%Y-%m-%d') AS DATE) END::DATE AS cutoff,
       cutoff IS NOT NULL AS valid
FROM load_requests
"""

# Loads are union-distinct, so after run i the target holds the stored rows and
# every clean row dated on or after the smallest cutoff loaded so far.
REPLAY_LOAD_REQUESTS_SQL = f"""
WITH {_CLEAN_SQL},
req AS ({RESOLVE_LOAD_DATES_SQL}),
runs AS (
  SELECT run_id, cutoff, CASE WHEN valid THEN 'loaded' ELSE 'rejected' END AS status,
         min(cutoff) OVER (ORDER BY run_id ROWS UNBOUNDED PRECEDING) AS reach
  FROM req),
novel AS (SELECT * FROM clean EXCEPT SELECT * FROM stored),
base AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM stored)),
sized AS (
  SELECT r.run_id, r.cutoff, r.status,
         (SELECT n FROM base) + (SELECT count(*) FROM novel WHERE r.reach IS NOT NULL AND novel.noted_date >= r.reach)
           AS target_rows
  FROM runs r)
SELECT run_id, cutoff, status,
       (target_rows - coalesce(lag(target_rows) OVER (ORDER BY run_id), (SELECT n FROM base)))::BIGINT AS rows_added,
       target_rows::BIGINT AS target_rows
FROM sized
"""

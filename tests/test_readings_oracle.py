"""Each readings and load job against DuckDB SQL stating its result."""

import pytest

from tests.compare import assert_same
from thermofeed.plans import blocks, exports, loads, readings

CASES = {
    "filter_since_date": (blocks.filter_since_date_job, loads.INCREMENT_CANDIDATES_SQL),
    "outdoor_temp_at_indoor_readings": (readings.outdoor_temp_at_indoor_readings_job, readings.OUTDOOR_TEMP_AT_INDOOR_READINGS_SQL),
    "backfill_date_range": (loads.backfill_date_range_job, loads.BACKFILL_DATE_RANGE_SQL),
    "export_duplicate_files": (exports.export_duplicate_files_job, exports.EXPORT_DUPLICATE_FILES_SQL),
    "clean_readings": (readings.clean_readings_job, readings.CLEAN_READINGS_SQL),
    "hottest_readings": (readings.hottest_readings_job, readings.HOTTEST_READINGS_SQL),
    "coldest_readings": (readings.coldest_readings_job, readings.COLDEST_READINGS_SQL),
    "normalize_reading_dates": (readings.normalize_reading_dates_job, readings.NORMALIZE_READING_DATES_SQL),
    "dedupe_readings": (readings.dedupe_readings_job, readings.DEDUPE_READINGS_SQL),
    "conflicting_reading_ids": (readings.conflicting_reading_ids_job, readings.CONFLICTING_READING_IDS_SQL),
    "indoor_temp_bounds": (readings.indoor_temp_bounds_job, readings.INDOOR_TEMP_BOUNDS_SQL),
    "trimmed_indoor_readings": (readings.trimmed_indoor_readings_job, readings.TRIMMED_INDOOR_READINGS_SQL),
    "room_temp_bounds": (readings.room_temp_bounds_job, readings.ROOM_TEMP_BOUNDS_SQL),
    "clean_readings_by_room": (readings.clean_readings_by_room_job, readings.CLEAN_READINGS_BY_ROOM_SQL),
    "daily_room_temp_summary": (readings.daily_room_temp_summary_job, readings.DAILY_ROOM_TEMP_SUMMARY_SQL),
    "hottest_readings_per_day": (readings.hottest_readings_per_day_job, readings.HOTTEST_READINGS_PER_DAY_SQL),
    "coldest_readings_per_room": (readings.coldest_readings_per_room_job, readings.COLDEST_READINGS_PER_ROOM_SQL),
    "indoor_outdoor_daily_gap": (readings.indoor_outdoor_daily_gap_job, readings.INDOOR_OUTDOOR_DAILY_GAP_SQL),
    "temperature_histogram": (readings.temperature_histogram_job, readings.TEMPERATURE_HISTOGRAM_SQL),
    "increment_candidates": (loads.increment_candidates_job, loads.INCREMENT_CANDIDATES_SQL),
    "load_full_history": (loads.load_full_history_job, loads.LOAD_FULL_HISTORY_SQL),
    "load_incremental": (loads.load_incremental_job, loads.LOAD_INCREMENTAL_SQL),
    "readings_etl": (loads.readings_etl_job, loads.LOAD_INCREMENTAL_SQL),
    "repair_increment_store": (loads.repair_increment_store_job, loads.REPAIR_INCREMENT_STORE_SQL),
    "late_readings_missed": (loads.late_readings_missed_job, loads.LATE_READINGS_MISSED_SQL),
    "increment_rows_not_in_history": (loads.increment_rows_not_in_history_job,
                                      loads.INCREMENT_ROWS_NOT_IN_HISTORY_SQL),
    "upsert_readings_by_id": (loads.upsert_readings_by_id_job, loads.UPSERT_READINGS_BY_ID_SQL),
    "resolve_load_dates": (loads.resolve_load_dates_job, loads.RESOLVE_LOAD_DATES_SQL),
    "replay_load_requests": (loads.replay_load_requests_job, loads.REPLAY_LOAD_REQUESTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", ["clean_readings", "hottest_readings", "coldest_readings", "dedupe_readings",
                                  "conflicting_reading_ids", "indoor_temp_bounds", "clean_readings_by_room",
                                  "hottest_readings_per_day", "coldest_readings_per_room", "load_incremental",
                                  "upsert_readings_by_id", "late_readings_missed"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_write_readings_csv_matches_sql(spark, data_dir):
    from thermofeed.plans import exports

    assert_same(exports.write_readings_csv_job(spark, data_dir), data_dir, exports.WRITE_READINGS_CSV_SQL)


BLOCK_CASES = {
    "filter_equals": ("filter_equals_job", "FILTER_EQUALS_SQL"),
    "exact_quantiles": ("exact_quantiles_job", "EXACT_QUANTILES_SQL"),
    "filter_between": ("filter_between_job", "FILTER_BETWEEN_SQL"),
    "union_by_name": ("union_by_name_job", "UNION_BY_NAME_SQL"),
    "timestamp_to_date": ("timestamp_to_date_job", "TIMESTAMP_TO_DATE_SQL"),
    "parse_iso_date": ("parse_iso_date_job", "PARSE_ISO_DATE_SQL"),
}


@pytest.mark.parametrize("name", sorted(BLOCK_CASES))
def test_building_blocks_match_sql(spark, data_dir, name):
    from thermofeed.plans import blocks

    job, sql = BLOCK_CASES[name]
    assert_same(getattr(blocks, job)(spark, data_dir), data_dir, getattr(blocks, sql))


def test_csv_round_trip_gives_clean_rows(spark, data_dir):
    from thermofeed.plans import blocks

    assert_same(blocks.csv_scan_job(spark, data_dir), data_dir, readings.CLEAN_READINGS_SQL)


STREAM_CASES = {
    "stream_dedupe_readings": ("stream_dedupe_readings_job", "STREAM_DEDUPE_READINGS_SQL"),
    "stream_hot_alerts": ("stream_hot_alerts_job", "STREAM_HOT_ALERTS_SQL"),
    "stream_hourly_room_temps": ("stream_hourly_room_temps_job", "STREAM_HOURLY_ROOM_TEMPS_SQL"),
    "stream_sensor_sessions": ("stream_sensor_sessions_job", "STREAM_SENSOR_SESSIONS_SQL"),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_results_match_sql(spark, data_dir, name):
    from thermofeed.streaming import readings as stream_readings

    job, sql = STREAM_CASES[name]
    assert_same(getattr(stream_readings, job)(spark, data_dir), data_dir, getattr(stream_readings, sql))


def test_duplicate_documents_match_sql(spark, data_dir):
    from thermofeed.plans import feeds

    assert_same(feeds.duplicate_feed_documents_job(spark, data_dir), data_dir, feeds.DUPLICATE_FEED_DOCUMENTS_SQL)


@pytest.mark.parametrize("name", ["room_hourly_profile", "reading_gap_report"])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_coverage_jobs_match_sql(spark, request, which, name):
    from thermofeed.plans import coverage

    d = request.getfixturevalue(which)
    job = getattr(coverage, f"{name}_job")
    sql = getattr(coverage, f"{name.upper()}_SQL")
    assert_same(job(spark, d), d, sql)

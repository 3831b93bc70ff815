"""Every job with a SQL statement of its result returns exactly that result.

The job runs on Spark over the smallest tables; the SQL runs on DuckDB over
the same files. Results are compared as multisets, both ways, with EXCEPT ALL.
"""

from __future__ import annotations

import duckdb
import pytest

from voltarc.plans import archive_jobs, audit_jobs, catalog_jobs, grid_jobs, history_jobs, report_jobs, schedule_jobs, staging_jobs, upkeep_jobs

TABLES = ["signal_catalog", "unit_bands", "analog_event", "analog_state", "discrete_event",
          "discrete_state", "analog_csv_lines", "analog_archive"]

PAIRS = {
    "catalog_code_conflicts": (catalog_jobs.catalog_code_conflicts, catalog_jobs.CODE_CONFLICTS_SQL),
    "signal_counts_per_subsystem": (catalog_jobs.signal_counts_per_subsystem, catalog_jobs.SIGNAL_COUNTS_SQL),
    "expected_daily_volume": (catalog_jobs.expected_daily_volume, catalog_jobs.EXPECTED_DAILY_VOLUME_SQL),
    "select_signals": (catalog_jobs.select_signals, catalog_jobs.SELECTED_SIGNALS_SQL),
    "select_signals_case_sensitive": (catalog_jobs.select_signals_case_sensitive, catalog_jobs.SELECTED_SIGNALS_CASE_SENSITIVE_SQL),
    "project_signals": (catalog_jobs.project_signals, catalog_jobs.PROJECTED_SIGNALS_SQL),
    "catalog_scan": (catalog_jobs.catalog_scan, catalog_jobs.CATALOG_ROWS_SQL),
    "unit_band_lookup": (catalog_jobs.unit_band_lookup, catalog_jobs.UNIT_BANDS_OF_SIGNALS_SQL),
    "time_spine": (grid_jobs.time_spine, grid_jobs.TIME_SPINE_SQL),
    "signal_time_grid": (grid_jobs.signal_time_grid, grid_jobs.SIGNAL_TIME_GRID_SQL),
    "stride_sample": (grid_jobs.stride_sample, grid_jobs.STRIDE_SAMPLE_SQL),
    "jitter_time": (grid_jobs.jitter_time, grid_jobs.JITTER_TIME_SQL),
    "fill_in_band": (grid_jobs.fill_in_band, grid_jobs.FILL_IN_BAND_SQL),
    "synthetic_analog_day": (grid_jobs.synthetic_analog_day, grid_jobs.SYNTHETIC_ANALOG_DAY_SQL),
    "synthetic_discrete_day": (grid_jobs.synthetic_discrete_day, grid_jobs.SYNTHETIC_DISCRETE_DAY_SQL),
    "with_profile_columns": (staging_jobs.with_profile_columns, staging_jobs.WITH_PROFILE_COLUMNS_SQL),
    "state_to_event": (staging_jobs.state_to_event, staging_jobs.STATE_AS_EVENTS_SQL),
    "event_to_state": (staging_jobs.event_to_state, staging_jobs.EVENTS_ON_PAGE_SQL),
    "distinct_time_pages": (staging_jobs.distinct_time_pages, staging_jobs.DISTINCT_TIME_PAGES_SQL),
    "page_index_copy": (staging_jobs.page_index_copy, staging_jobs.PAGE_INDEX_COPY_SQL),
    "hourly_page_index": (staging_jobs.hourly_page_index, staging_jobs.HOURLY_PAGE_INDEX_SQL),
    "staged_day_scan": (staging_jobs.staged_day_scan, staging_jobs.STAGED_DAY_SQL),
    "external_table_scan": (staging_jobs.external_table_scan, staging_jobs.EXTERNAL_TABLE_SQL),
    "stage_analog_events": (staging_jobs.stage_analog_events, staging_jobs.STAGED_ANALOG_EVENTS_SQL),
    "stage_analog_snapshots": (staging_jobs.stage_analog_snapshots, staging_jobs.STAGED_ANALOG_SNAPSHOTS_SQL),
    "stage_discrete": (staging_jobs.stage_discrete, staging_jobs.STAGED_DISCRETE_SQL),
    "stage_replace": (staging_jobs.stage_replace, staging_jobs.STAGE_REPLACE_SQL),
    "create_if_absent": (staging_jobs.create_if_absent, staging_jobs.CREATE_IF_ABSENT_SQL),
    "empty_typed_table": (staging_jobs.empty_typed_table, staging_jobs.EMPTY_EVENT_TABLE_SQL),
    "merge_event_state_analog": (archive_jobs.merge_event_state_analog, archive_jobs.MERGED_ANALOG_SQL),
    "merge_event_state_discrete": (archive_jobs.merge_event_state_discrete, archive_jobs.MERGED_DISCRETE_SQL),
    "with_time_normal": (archive_jobs.with_time_normal, archive_jobs.WITH_TIME_NORMAL_SQL),
    "with_time_normal_moscow": (archive_jobs.with_time_normal_moscow, archive_jobs.WITH_TIME_NORMAL_MOSCOW_SQL),
    "to_epoch_seconds": (archive_jobs.to_epoch_seconds, archive_jobs.EPOCH_SECONDS_SQL),
    "routing_keys": (archive_jobs.routing_keys, archive_jobs.ROUTING_KEYS_SQL),
    "archive_range_check": (archive_jobs.archive_range_check, archive_jobs.IN_ARCHIVE_RANGE_SQL),
    "archive_range_rejects": (archive_jobs.archive_range_rejects, archive_jobs.OUT_OF_ARCHIVE_RANGE_SQL),
    "archive_analog_day": (archive_jobs.archive_analog_day, archive_jobs.ARCHIVED_ANALOG_SQL),
    "archive_discrete_day": (archive_jobs.archive_discrete_day, archive_jobs.ARCHIVED_DISCRETE_SQL),
    "archive_append": (archive_jobs.archive_append, archive_jobs.ARCHIVE_AFTER_APPEND_SQL),
    "archive_layout": (archive_jobs.archive_layout, archive_jobs.ARCHIVE_LAYOUT_SQL),
    "archive_rerun_replace": (archive_jobs.archive_rerun_replace, archive_jobs.ARCHIVE_AFTER_RERUN_SQL),
    "archive_dedupe": (archive_jobs.archive_dedupe, archive_jobs.DEDUPED_ARCHIVE_SQL),
    "backfill_archive": (archive_jobs.backfill_archive, archive_jobs.BACKFILL_REPORT_SQL),
    "daily_run": (archive_jobs.daily_run, archive_jobs.DAILY_RUN_SQL),
    "load_counts": (report_jobs.load_counts, report_jobs.LOAD_COUNTS_SQL),
    "discrete_load_counts": (report_jobs.discrete_load_counts, report_jobs.DISCRETE_LOAD_COUNTS_SQL),
    "late_row_report": (report_jobs.late_row_report, report_jobs.LATE_ROWS_SQL),
    "staging_validation_report": (report_jobs.staging_validation_report, report_jobs.STAGING_VALIDATION_SQL),
    "state_page_mismatch": (report_jobs.state_page_mismatch, report_jobs.STATE_PAGE_MISMATCH_SQL),
    "page_offset_consistency": (report_jobs.page_offset_consistency, report_jobs.PAGE_OFFSET_CONSISTENCY_SQL),
    "archive_doubled_loads": (report_jobs.archive_doubled_loads, report_jobs.DOUBLED_LOADS_SQL),
    "time_normal_zone_mismatch": (report_jobs.time_normal_zone_mismatch, report_jobs.ZONE_OFFSETS_SQL),
    "merge_duplicate_counts": (report_jobs.merge_duplicate_counts, report_jobs.MERGE_DUPLICATE_COUNTS_SQL),
    "discrete_overflow_quarantine": (report_jobs.discrete_overflow_quarantine, report_jobs.OVERFLOW_ROWS_SQL),
    "signal_completeness": (report_jobs.signal_completeness, report_jobs.SIGNAL_COMPLETENESS_SQL),
    "archive_month_compaction": (upkeep_jobs.archive_month_compaction, upkeep_jobs.COMPACTED_ARCHIVE_SQL),
    "archive_time_repair": (upkeep_jobs.archive_time_repair, upkeep_jobs.REPAIRED_ARCHIVE_SQL),
    "archive_by_year": (schedule_jobs.archive_by_year, schedule_jobs.ROWS_BY_YEAR_SQL),
    "archive_catch_up": (schedule_jobs.archive_catch_up, schedule_jobs.CAUGHT_UP_SQL),
    "hourly_signal_snapshot": (history_jobs.hourly_signal_snapshot, history_jobs.HOURLY_SNAPSHOT_SQL),
    "discrete_change_log": (history_jobs.discrete_change_log, history_jobs.CHANGE_LOG_SQL),
    "band_excursions": (history_jobs.band_excursions, history_jobs.EXCURSIONS_SQL),
    "hourly_energy": (history_jobs.hourly_energy, history_jobs.HOURLY_ENERGY_SQL),
    "archive_signal_days": (history_jobs.archive_signal_days, history_jobs.SIGNAL_DAYS_SQL),
    "load_selection_audit": (audit_jobs.load_selection_audit, audit_jobs.SELECTION_AUDIT_SQL),
    "archive_reconcile": (audit_jobs.archive_reconcile, audit_jobs.RECONCILED_SQL),
}
#: Columns of sums in floating point, whose last digits depend on the order of adding.
ROUNDED = {"hourly_energy": "energy_mwh", "archive_signal_days": "mean_data"}


@pytest.fixture(scope="module")
def duck(small_folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(name, spark, small_folder, duck):
    job, sql = PAIRS[name]
    df = job(spark, small_folder)
    got = df.toArrow()
    cur = duck.cursor()
    expected = cur.sql(sql).to_arrow_table()
    assert [c.lower() for c in got.column_names] == [c.lower() for c in expected.column_names]
    cur.register("got_rows", got)
    cur.register("expected_rows", expected)
    columns = f"* REPLACE (round({ROUNDED[name]}, 6) AS {ROUNDED[name]})" if name in ROUNDED else "*"
    missing = cur.sql(f"SELECT count(*) FROM (SELECT {columns} FROM expected_rows EXCEPT ALL SELECT {columns} FROM got_rows)").fetchall()[0][0]
    extra = cur.sql(f"SELECT count(*) FROM (SELECT {columns} FROM got_rows EXCEPT ALL SELECT {columns} FROM expected_rows)").fetchall()[0][0]
    assert (missing, extra) == (0, 0), f"{name}: {missing} rows missing, {extra} unexpected"
    assert got.num_rows == expected.num_rows

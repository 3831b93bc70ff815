"""Plan checks: filters and column pruning reach the scans, and no plan evaluates Python."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from voltarc import session
from voltarc.plans import archive_jobs, csv_jobs, grid_jobs, report_jobs
from voltarc.sources import csv_files
from voltarc.tables import read_table, table_path


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_merge_pushes_filters_and_runs_no_python(spark, small_folder):
    from voltarc.plans.archive import archive_rows
    from pyspark.sql import functions as F

    subs = F.col("sub_sys").isin(10, 80)
    ev = read_table(spark, small_folder, "analog_event").where(subs)
    st = read_table(spark, small_folder, "analog_state").where(subs)
    plan = plan_of(archive_rows(ev, st, "analog")["admitted"])
    assert "PushedFilters: [In(sub_sys, [10,80]), IsNotNull(time), GreaterThanOrEqual(time,1759276800)" in plan
    assert "Python" not in plan


def test_reports_read_only_needed_columns(spark, small_folder):
    plan = plan_of(report_jobs.load_counts(spark, small_folder))
    assert "ReadSchema: struct<num_sign:int,sub_sys:int,load_day:date>" in plan
    assert "HashAggregate" in plan


def test_no_python_in_grid_or_csv_plans(spark, small_folder):
    lines = read_table(spark, small_folder, "analog_csv_lines")
    for df in (grid_jobs.signal_time_grid(spark, small_folder), csv_files.parse_lines(lines),
               archive_jobs.merge_event_state_analog(spark, small_folder)):
        assert "Python" not in plan_of(df)
    assert csv_jobs.LOADED_SCHEMA.fieldNames()[:2] == ["file_name", "line_no"]


def test_month_reads_of_the_archive_prune_partitions(spark, small_folder, work_root):
    from pyspark.sql import functions as F

    from voltarc.plans.archive import archive_load, read_archive_with_partitions

    subs = F.col("sub_sys").isin(10, 80)
    archive_load(read_table(spark, small_folder, "analog_event").where(subs),
                 read_table(spark, small_folder, "analog_state").where(subs), work_root, "analog")
    october = read_archive_with_partitions(spark, work_root, "analog").where(
        (F.col("year") == 2025) & (F.col("month") == 10) & (F.col("time") >= 1761436800))
    plan = plan_of(october)
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,1761436800)]" in plan
    assert october.where(F.col("month") != 10).count() == 0


def test_equal_rows_meet_before_they_are_counted(spark, small_folder):
    from voltarc.plans import audit_jobs
    from voltarc.plans.archive import archive_rows

    ev, st = (read_table(spark, small_folder, name) for name in ("analog_event", "analog_state"))
    for df in (archive_jobs.merge_event_state_analog(spark, small_folder), report_jobs.merge_duplicate_counts(spark, small_folder),
               audit_jobs.archive_reconcile(spark, small_folder), archive_rows(ev, st, "analog")["set_aside"]):
        tree = plan_of(df).split("\n\n")[0]
        assert "Aggregate" in tree and "Aggregate" not in tree[tree.rindex("Exchange"):]


@pytest.fixture()
def small_tasks(monkeypatch):
    """One task for each 10 kB of input files, so that small tables count as large ones."""
    monkeypatch.setattr(session, "TASK_FILE_BYTES", 10_000)
    return lambda *tables: -(-sum(os.path.getsize(t) for t in tables) // 10_000)


def test_large_loads_are_merged_by_more_tasks(spark, small_folder, small_tasks):
    from voltarc.plans.archive import merged_once

    ev, st = (read_table(spark, small_folder, name) for name in ("analog_event", "analog_state"))
    expected = small_tasks(*(table_path(small_folder, name) for name in ("analog_event", "analog_state")))
    assert expected > int(spark.conf.get("spark.sql.shuffle.partitions"))
    with merged_once(ev, st, "analog") as parts:
        assert parts["all"].rdd.getNumPartitions() == expected


def test_time_slices_are_not_packed_by_their_compressed_size(spark, small_folder):
    from voltarc.plans import history_jobs

    assert "REPARTITION_BY_NUM" in plan_of(history_jobs.band_excursions(spark, small_folder))

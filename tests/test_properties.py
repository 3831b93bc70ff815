"""Laws of the jobs: results do not depend on partitioning or the session zone; reruns change nothing."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from voltarc.plans import archive_jobs, catalog_jobs, grid_jobs, report_jobs, staging_jobs
from voltarc.plans.archive import read_archive
from voltarc.plans.daily import run_day
from voltarc.tables import read_table


def rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", [
    archive_jobs.merge_event_state_analog,
    archive_jobs.with_time_normal,
    report_jobs.late_row_report,
    grid_jobs.jitter_time,
    catalog_jobs.signal_counts_per_subsystem,
    staging_jobs.event_to_state,
])
def test_independent_of_partitions_and_zone(spark, small_folder, job):
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = rows(job(spark, small_folder))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        b = rows(job(spark, small_folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])
    assert a == b


def test_event_to_state_is_a_sub_multiset(spark, small_folder):
    ev = read_table(spark, small_folder, "analog_event")
    state = staging_jobs.event_to_state(spark, small_folder).drop("time_page")
    assert state.exceptAll(ev).count() == 0


def test_daily_run_twice_gives_the_same_archive(spark, small_folder, work_root):
    analog = read_table(spark, small_folder, "analog_event")
    discrete = read_table(spark, small_folder, "discrete_event")
    day = date(2025, 10, 27)
    first = rows(run_day(spark, analog, discrete, work_root, day))
    archived = {fam: rows(read_archive(spark, f"{work_root}/archive", fam)) for fam in ("analog", "discrete")}
    assert rows(run_day(spark, analog, discrete, work_root, day)) == first
    assert {fam: rows(read_archive(spark, f"{work_root}/archive", fam)) for fam in ("analog", "discrete")} == archived
    assert {r[-1] for r in archived["analog"]} == {day}


def test_archive_files_are_zstd(spark, small_folder, work_root):
    from pyspark.sql import functions as F
    from voltarc.plans import archive as jobs

    subs = F.col("sub_sys").isin(10, 80)
    jobs.archive_load(read_table(spark, small_folder, "analog_event").where(subs),
                      read_table(spark, small_folder, "analog_state").where(subs), work_root, "analog")
    files = read_archive(spark, work_root, "analog").inputFiles()
    assert files
    meta = pq.ParquetFile(files[0].replace("file:", "")).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"

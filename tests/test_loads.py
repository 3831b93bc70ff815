"""Staging and archive loads: reruns, replacement, append, missing days, resume, publish, streams."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from voltarc.operators.reports import approx_signals, load_counts
from voltarc.plans import archive as jobs
from voltarc.plans import publish, staging
from voltarc.plans.archive import read_archive
from voltarc.schemas import ANALOG_EVENT, ANALOG_STATE, PAGE_INDEX
from voltarc.sources import store
from voltarc.sources.layout import EVENT, PAGES, STATE
from voltarc.sources.staged import staged_day_scan, staged_scan
from voltarc.streaming.archive_stream import start_archive_stream
from voltarc.streaming.counts_stream import running_counts, start_counts_stream
from voltarc.tables import read_table

D1, D2 = date(2025, 10, 27), date(2025, 10, 28)
T1 = 1761523200  # 2025-10-27 00:00:00 UTC


def row(t, num=1, data=1.0, sub=10, day=D1, code="c"):
    return (t, 476000, num, data, 0, 1, 1, 0, code, sub, day)


def events(spark, rows):
    return spark.createDataFrame(rows, ANALOG_EVENT)


def states(spark, rows):
    return events(spark, rows).select(F.col("time").alias("time_page"), "*")


def _comparable(v):
    return "NaN" if isinstance(v, float) and v != v else v


def archive_rows(spark, root):
    return sorted((tuple(_comparable(v) for v in r) for r in read_archive(spark, root, "analog").collect()), key=str)


def test_rerun_replaces_the_day_and_leaves_others(spark, work_root):
    ev = events(spark, [row(T1), row(T1 + 5), row(T1 + 86400, day=D2)])
    jobs.archive_load(ev, states(spark, []), work_root, "analog")
    first = archive_rows(spark, work_root)
    jobs.archive_load(ev, states(spark, []), work_root, "analog")
    assert archive_rows(spark, work_root) == first
    fewer = events(spark, [row(T1)])
    jobs.archive_load(fewer, states(spark, []), work_root, "analog")
    got = archive_rows(spark, work_root)
    assert len(got) == 2 and {r[-1] for r in got} == {D1, D2}


def test_files_of_a_split_day_cover_separate_times(spark, work_root):
    ev = events(spark, [row(T1 + k // 2, num=k % 2) for k in range(4000)])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        jobs.archive_load(ev, states(spark, []), work_root, "analog", layout="range")
    finally:
        spark.conf.unset(coalesce)
    files = read_archive(spark, work_root, "analog").groupBy(F.input_file_name()).agg(F.min("time"), F.max("time"), F.count("*")).collect()
    spans = sorted((first, last) for _, first, last, _ in files)
    assert len(spans) > 1 and sum(r[3] for r in files) == 4000
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_time_ranges_stay_small_in_large_loads(spark, work_root, monkeypatch):
    monkeypatch.setattr(store, "RANGE_ROWS", 100)
    ev = events(spark, [row(T1 + k) for k in range(4000)])
    jobs.archive_load(ev, states(spark, []), work_root, "analog", layout="range")
    counts = [r["count"] for r in read_archive(spark, work_root, "analog").groupBy(F.input_file_name()).count().collect()]
    assert sum(counts) == 4000 and max(counts) < 300


def test_replace_empties_a_month_the_new_load_no_longer_has(spark, work_root):
    late = 1761436800 - 40 * 86400  # a reading from September, loaded on D1
    jobs.archive_load(events(spark, [row(T1), row(late)]), states(spark, []), work_root, "analog",
                      rng=jobs.ArchiveRange(start=datetime(2025, 9, 1)))
    assert len(archive_rows(spark, work_root)) == 2
    jobs.archive_load(events(spark, [row(T1)]), states(spark, []), work_root, "analog")
    assert [r[0] for r in archive_rows(spark, work_root)] == [T1]


def test_append_mode_doubles(spark, work_root):
    ev = events(spark, [row(T1)])
    for _ in range(2):
        jobs.archive_load(ev, states(spark, []), work_root, "analog", mode="append")
    assert len(archive_rows(spark, work_root)) == 2


def test_missing_staged_day_is_an_error(spark, work_root):
    with pytest.raises(AnalysisException):
        staged_day_scan(spark, work_root, "analog", EVENT, ANALOG_EVENT, 10, D1).collect()
    with pytest.raises(AnalysisException):
        jobs.archive_staged(spark, work_root, f"{work_root}/archive", "analog", keys=[(10, D1)])


def test_staging_without_matching_rows(spark, work_root):
    # Subsystem 10 with no on-page readings has no pages; discrete days always get 24 pages.
    staging.stage_analog_events(events(spark, [row(T1 + 1)]), work_root, page_copy_to=None)
    assert staged_scan(spark, work_root, "analog", PAGES, PAGE_INDEX, keys=[(10, D1)]).count() == 0
    assert staged_scan(spark, work_root, "analog", STATE, ANALOG_STATE, keys=[(10, D1)]).count() == 0
    raw = spark.createDataFrame([(T1 + 10, 0, 1, 99999, 0, 1, 0, "c", 16, D1)],
                                "time bigint, Mcs bigint, num_sign bigint, data bigint, Pr bigint, bstate bigint, "
                                "bsrc bigint, kks_id_signal string, sub_sys int, load_day date")
    staging.stage_discrete(raw, work_root)
    assert staged_scan(spark, work_root, "discrete", PAGES, PAGE_INDEX, keys=[(16, D1)]).count() == 24


def test_snapshot_staging_writes_an_empty_event_table(spark, work_root):
    pages = spark.createDataFrame([(D1, T1)], "load_day date, time_page int")
    staging.stage_analog_snapshots(events(spark, [row(T1, sub=80)]), pages, work_root)
    assert staged_day_scan(spark, work_root, "analog", EVENT, ANALOG_EVENT, 80, D1).count() == 0
    assert staged_day_scan(spark, work_root, "analog", STATE, ANALOG_STATE, 80, D1).count() == 1


def test_resumed_backfill_equals_one_run(spark, work_root, small_folder):
    subs = F.col("sub_sys").isin(10, 80)
    ev = read_table(spark, small_folder, "analog_event").where(subs)
    st = read_table(spark, small_folder, "analog_state").where(subs)
    once = f"{work_root}/once"
    jobs.backfill(spark, {"analog": (ev, st)}, once, date(2025, 10, 26), date(2025, 11, 8))
    resumed = f"{work_root}/resumed"
    jobs.backfill(spark, {"analog": (ev, st)}, resumed, date(2025, 10, 26), date(2025, 10, 29), run_name="r", days_per_pass=2)
    day = F.col("load_day") == F.lit(date(2025, 10, 30))
    jobs.archive_load(ev.where(day & (F.col("sub_sys") == 10)), st.where(day).limit(3), resumed, "analog", mode="append")
    jobs.backfill(spark, {"analog": (ev, st)}, resumed, date(2025, 10, 26), date(2025, 11, 8), run_name="r", days_per_pass=5)
    assert archive_rows(spark, resumed) == archive_rows(spark, once)


def test_publish_switches_all_tables_together(spark, work_root):
    keys = {(10, D1)}
    v1 = publish.publish({EVENT: events(spark, [row(T1)]), STATE: states(spark, [row(T1)])}, work_root, keys)
    assert publish.read_published(spark, work_root, EVENT, ANALOG_EVENT).count() == 1
    before = publish.current_versions(spark, work_root)
    v2 = publish.publish({EVENT: events(spark, [row(T1), row(T1 + 5)]), STATE: states(spark, [])}, work_root, keys)
    assert v2 > v1
    assert publish.read_published(spark, work_root, EVENT, ANALOG_EVENT).count() == 2
    assert publish.read_published(spark, work_root, STATE, ANALOG_STATE).count() == 0
    assert publish.read_published(spark, work_root, STATE, ANALOG_STATE, before).count() == 1


def test_approx_signals_within_five_percent(spark, small_folder):
    ev = read_table(spark, small_folder, "analog_event")
    st = read_table(spark, small_folder, "analog_state")
    approx = {(r.sub_sys, r.load_day): r.approx_signals for r in approx_signals(ev, st).collect()}
    exact = ev.select("sub_sys", "load_day", "num_sign").unionByName(st.select("sub_sys", "load_day", "num_sign"))
    exact = {(r.sub_sys, r.load_day): r.n for r in
             exact.groupBy("sub_sys", "load_day").agg(F.countDistinct("num_sign").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_streams_survive_restart(spark, work_root, small_folder):
    from voltarc.sources.staged import run_keys_of, write_stage

    ev = read_table(spark, small_folder, "analog_event")
    st = read_table(spark, small_folder, "analog_state")
    write_stage(ev, work_root, "analog", EVENT, run_keys_of(ev))
    write_stage(st, work_root, "analog", STATE, run_keys_of(st))
    for _ in range(2):
        start_archive_stream(spark, work_root, f"{work_root}/archive", f"{work_root}/_ck", max_files_per_trigger=16).awaitTermination()
    batch = f"{work_root}/batch"
    jobs.archive_load(ev.where(F.col("sub_sys").isin(10, 80)), st.where(F.col("sub_sys").isin(10, 80)), batch, "analog")
    assert archive_rows(spark, f"{work_root}/archive") == archive_rows(spark, batch)
    source = f"{work_root}/staging/analog/event"
    for _ in range(2):
        stream = spark.readStream.schema(ANALOG_EVENT).option("maxFilesPerTrigger", "10").parquet(source)
        start_counts_stream(spark, stream, f"{work_root}/counts", f"{work_root}/_ck2").awaitTermination()
    got = sorted(tuple(r) for r in running_counts(spark, f"{work_root}/counts").collect())
    assert got == sorted(tuple(r) for r in load_counts(ev).collect())


def test_page_index_is_copied_to_subsystem_80(spark, work_root):
    staging.stage_analog_events(events(spark, [row(T1), row(T1 + 5), row(T1 + 7), row(T1 + 5, num=2)]), work_root)
    pages = staged_scan(spark, work_root, "analog", PAGES, PAGE_INDEX, keys=[(10, D1), (80, D1)])
    by_sub = {}
    for r in pages.collect():
        by_sub.setdefault(r.sub_sys, set()).add(r.time_page)
    assert by_sub == {10: {T1, T1 + 5}, 80: {T1, T1 + 5}}


def test_report_when_every_row_is_outside_the_range(spark, work_root):
    early = 1759276800 - 86400  # 2025-09-30, before the archive range
    keys = jobs.archive_load(events(spark, [row(early), row(None)]), states(spark, []), work_root, "analog")
    report = jobs.load_report(spark, work_root, "analog", keys).collect()
    assert [(r.archived_rows, r.out_of_range_rows, r.quarantined_rows) for r in report] == [(0, 2, 0)]


def test_csv_stream_handles_each_line_once(spark, work_root):
    import os

    from voltarc.plans.csv_jobs import LOADED_SCHEMA
    from voltarc.sources import csv_files
    from voltarc.streaming.csv_stream import loaded_rows, start_csv_stream

    folder = os.path.join(work_root.replace("file:", ""), "incoming")
    os.makedirs(folder, exist_ok=True)
    # Made-up reading lines for the test, one of them bad.
    texts = {"a.csv": "1761437220,476000,1,50.1,0,1,1,0,c1\n1761437225,476000,2,,0,1,1,0,\"c,2\"\n",
             "b.csv": "n/a,476000,3,1.0,0,1,1,0,c3\r\n1761437230,476000,3,1.0,0,1,1,0,c3\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    for _ in range(2):
        start_csv_stream(spark, folder, f"{work_root}/out", f"{work_root}/_ck", max_files_per_trigger=1).awaitTermination()
    streamed = loaded_rows(spark, f"{work_root}/out", LOADED_SCHEMA)
    batch, _ = csv_files.csv_quarantine_load(csv_files.read_csv_lines(spark, folder))
    assert sorted((r.file_name, r.line_no) for r in streamed.collect()) == [("a.csv", 1), ("a.csv", 2), ("b.csv", 2)]
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_batches_archive_each_row_once(spark, work_root):
    from voltarc.streaming.archive_stream import load_batch

    def batch(rows, kind):
        return events(spark, rows).select(F.lit(kind).alias("kind"), "*")

    first = batch([row(T1), row(T1, data=None), row(T1 + 5, code="c   ")], "event")
    second = batch([row(T1 + 5), row(T1 + 10), row(T1, data=None)], "state").unionByName(
        batch([row(T1 + 15, code="x" * 30), row(None)], "event"))
    load_batch(spark, first, work_root, 0)
    load_batch(spark, first, work_root, 0)  # the same batch replayed after a restart
    load_batch(spark, second, work_root, 1)
    got = [(r[0], r[4]) for r in archive_rows(spark, work_root)]
    assert sorted(got, key=str) == sorted([(T1, 1.0), (T1, None), (T1 + 5, 1.0), (T1 + 10, 1.0)], key=str)


def test_dedupe_rewrites_only_dirty_loads_in_range(spark, work_root, small_folder):
    from voltarc.plans.archive_jobs import dedupe_archive, seed_archive

    existing = read_table(spark, small_folder, "analog_archive")
    seed_archive(existing, work_root)
    before = read_archive(spark, work_root, "analog")
    days = sorted({r.load_day for r in before.select("load_day").distinct().collect()})
    mid = days[len(days) // 2]
    keys = dedupe_archive(spark, work_root, "analog", first_day=mid)
    assert all(d >= mid for _, d in keys)
    after = read_archive(spark, work_root, "analog")
    late = F.col("load_day") >= F.lit(mid)
    assert after.where(late).count() == before.where(late).distinct().count()
    assert after.where(~late).exceptAll(before.where(~late)).count() == 0
    assert before.where(~late).count() == after.where(~late).count()


def test_stream_compares_a_batch_only_with_its_own_loads(spark, work_root):
    from pyspark.sql import Row

    from voltarc.streaming.archive_stream import archived_slice, load_batch

    # Made-up readings of two subsystems on two days.
    rows = events(spark, [row(T1), row(T1 + 5)]).select(F.lit("event").alias("kind"), "*")
    loads = [(s, date(2025, 10, d)) for s in (10, 80) for d in (26, 27)]
    for k, (sub, day) in enumerate(loads):
        load_batch(spark, rows.withColumns({"sub_sys": F.lit(sub), "load_day": F.lit(day)}), work_root, k)
    spans = [Row(sub_sys=10, load_day=loads[0][1], lo=T1, hi=T1), Row(sub_sys=80, load_day=loads[1][1], lo=T1, hi=T1 + 5)]
    found = archived_slice(spark, work_root, spans).select("sub_sys", "load_day", "time").collect()
    assert sorted(map(tuple, found)) == [(10, loads[0][1], T1), (80, loads[1][1], T1), (80, loads[1][1], T1 + 5)]

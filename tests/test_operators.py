"""Edge cases of the operators on small hand-built rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from voltarc.functions.codes import fixed_width_code
from voltarc.operators import archive as arc
from voltarc.operators import catalog as cat
from voltarc.operators import grid
from voltarc.operators.merge import merge_event_state
from voltarc.schemas import ANALOG_EVENT, ANALOG_READING_COLUMNS, SIGNAL_CATALOG, UNIT_BANDS

T = 1761436800  # 2025-10-26 00:00:00 UTC


def catalog(spark, rows):
    return spark.createDataFrame(rows, SIGNAL_CATALOG)


def test_pattern_ignores_case_unless_asked(spark):
    rows = [("xEN6x", 1, None, "p", 10), ("xen6x", 2, None, "p", 10), ("xBATx", 3, None, "p", 10), (None, 4, None, "p", 10)]
    df = catalog(spark, rows)
    assert sorted(r.signal_indx for r in cat.select_signals(df, 10, "%EN6%").collect()) == [1, 2]
    assert [r.signal_indx for r in cat.select_signals(df, 10, "%EN6%", case_sensitive=True).collect()] == [1]


def test_match_all_pattern_takes_empty_code_only_when_configured(spark):
    rows = [("", 1, None, "p", 80), (None, 2, None, "p", 80), ("abc", 3, None, None, 80), ("abc", 4, None, "p", 16)]
    assert [r.signal_indx for r in cat.select_signals(catalog(spark, rows), 80, "%%").collect()] == [1]


def test_unit_band_lookup_is_exact(spark):
    bands = spark.createDataFrame([("А", 335.0, 346.0), ("кВ", -280.0, 280.0)], UNIT_BANDS)
    rows = [("c", 1, "А", "p", 10), ("c", 2, "A", "p", 10), ("c", 3, "кВ ", "p", 10), ("c", 4, None, "p", 10)]
    got = {r.signal_indx: (r.low, r.high) for r in cat.unit_band_lookup(catalog(spark, rows), bands).collect()}
    assert got == {1: (335.0, 346.0), 2: (10.0, 20.0), 3: (10.0, 20.0), 4: (10.0, 20.0)}


@pytest.mark.parametrize("step,count,last", [(5, 17280, 86395), (150, 576, 86250), (3600, 24, 82800)])
def test_time_spine_of_one_day(spark, step, count, last):
    times = [r.time for r in grid.time_spine(spark, date(2025, 10, 26), date(2025, 10, 26), step).collect()]
    assert len(times) == count and min(times) == T and max(times) == T + last


def test_day_instants_match_spine(spark):
    days = spark.createDataFrame([(date(2025, 10, 26),), (date(2025, 10, 26),)], "load_day date")
    got = grid.day_instants(days, [150]).collect()
    assert sorted(r.time for r in got) == list(range(T, T + 86400, 150))


def test_jitter_gives_one_offset_per_page(spark):
    keys = spark.createDataFrame([(16, date(2025, 10, 26))], "sub_sys int, load_day date")
    pages = grid.jitter_pages(grid.hourly_pages(keys), seed=7).collect()
    assert len(pages) == 24
    assert all(0 <= p.time - p.time_page < 3600 for p in pages)
    again = {(p.time_page, p.time) for p in grid.jitter_pages(grid.hourly_pages(keys.repartition(3)), seed=7).collect()}
    assert again == {(p.time_page, p.time) for p in pages}


def test_fill_in_band_stays_in_band_and_is_seeded(spark):
    rows = [(T + i * 5, n, "d", 49.8, 50.2) for i in range(200) for n in (1, 2)]
    g = spark.createDataFrame(rows, "time int, num_sign int, dimension string, low double, high double")
    a = {(r.time, r.num_sign): r.data for r in grid.fill_in_band(g, seed=3).collect()}
    b = {(r.time, r.num_sign): r.data for r in grid.fill_in_band(g.repartition(5), seed=3).collect()}
    assert a == b
    assert all(49.79 <= v <= 50.21 for v in a.values())
    assert len(set(a.values())) > 50


def readings(spark, rows):
    return spark.createDataFrame(rows, ANALOG_EVENT)


def reading(t, num=1, data=1.0, code="c", sub=10, day=date(2025, 10, 26)):
    return (t, 476000, num, data, 0, 1, 1, 0, code, sub, day)


@pytest.mark.parametrize("stride, signals", [(1, 3), (4, 6), (6, 4), (7, 7), (9, 5), (200_000, 3)])
def test_any_stride_matches_the_whole_grid(spark, stride, signals):
    rows = spark.createDataFrame([(10 * j, f"s{j}") for j in range(signals)], "signal_indx long, kks_id_signal string")
    start = grid.day_seconds(date(2025, 10, 26))
    want = [(start + p // signals, 10 * (p % signals)) for p in range(0, 86_400 * signals, stride)]
    got = grid.stride_sample(rows, date(2025, 10, 26), stride).select("time", "num_sign").toPandas()
    assert sorted(zip(got.time, got.num_sign)) == want


def test_stride_keeps_every_fifth_grid_row(spark):
    sig = catalog(spark, [("a", 10, None, "p", 10), ("b", 20, None, "p", 10)]).select("signal_indx", "kks_id_signal")
    got = grid.stride_sample(sig, date(2025, 10, 26)).collect()
    first = sorted((r.time - T, r.num_sign) for r in got)[:2]
    assert first == [(0, 10), (2, 20)]
    assert len(got) == 2 * 86400 // 5


def test_merge_collapses_equal_rows_and_keeps_differences(spark):
    cols = ANALOG_READING_COLUMNS
    a = readings(spark, [reading(T, data=None), reading(T, data=2.0)])
    b = readings(spark, [reading(T, data=None), reading(T, data=3.0)])
    merged = merge_event_state(a, b, cols).collect()
    assert len(merged) == 3
    st = a.limit(0).select(F.lit(0).alias("time_page"), "*")
    pair = readings(spark, [reading(T)]).select(F.lit(1).alias("time_page"), "*").unionByName(
        readings(spark, [reading(T)]).select(F.lit(2).alias("time_page"), "*"))
    assert merge_event_state(st.drop("time_page"), pair.drop("time_page"), cols).count() == 1


def test_merge_is_symmetric_and_idempotent(spark):
    cols = ANALOG_READING_COLUMNS
    a = readings(spark, [reading(T, data=float("nan")), reading(T, data=float("nan")), reading(T + 5)])
    b = readings(spark, [reading(T + 5), reading(T + 10)])
    ab = sorted(map(str, merge_event_state(a, b, cols).collect()))
    ba = sorted(map(str, merge_event_state(b, a, cols).collect()))
    assert ab == ba and len(ab) == 3
    m = merge_event_state(a, b, cols)
    assert merge_event_state(m, m, cols).count() == 3


def test_fixed_width_code(spark):
    ok = spark.createDataFrame([("ab",), ("x" * 25 + " ",), (None,)], "c string")
    got = [r.c for r in ok.select(fixed_width_code("c").alias("c")).collect()]
    assert got == ["ab" + " " * 23, "x" * 25, None]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("x" * 26,)], "c string").select(fixed_width_code("c")).collect()


def test_time_normal_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Moscow")
        df = readings(spark, [reading(T)])
        assert arc.with_time_normal(df).first().time_normal == datetime(2025, 10, 26, 0, 0, 0)
        assert arc.with_time_normal(df, tz="Europe/Moscow").first().time_normal == datetime(2025, 10, 26, 3, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_archive_range_bounds(spark):
    def secs(ts):
        return int((ts - datetime(1970, 1, 1)).total_seconds())

    times = [secs(datetime(2025, 10, 1)), secs(datetime(2025, 12, 31, 23, 59, 58)), secs(datetime(2025, 12, 31, 23, 59, 59)), None]
    df = readings(spark, [reading(t) for t in times])
    assert sorted(r.time for r in arc.archive_range_check(df).collect()) == times[:2]
    assert arc.archive_range_rejects(df).count() == 2


def test_strict_archive_range_fails_on_a_reject(spark):
    inside = readings(spark, [reading(T)])
    assert arc.archive_range_strict(inside).count() == 1
    with pytest.raises(PySparkException):
        arc.archive_range_strict(readings(spark, [reading(T), reading(None)])).collect()


def test_load_csv_files_from_disk(spark, work_root):
    import os

    from voltarc.plans.csv_jobs import load_csv_files

    folder = os.path.join(work_root.replace("file:", ""), "in")
    os.makedirs(folder, exist_ok=True)
    # Made-up reading lines for the test.
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("1761437220,476000,1000148,50.1572,0,1,1,0,39EN620CT600YA19\n1761437225,476000,1,1.0,0,1,1,0,c\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("1761437220,476000,1000148,50.1572,0,1,1,0,39EN620CT600YA19\nn/a,1,1,1,0,1,1,0,c\n")
    loaded = load_csv_files(spark, folder, f"{work_root}/csv", whole_files=True)
    assert sorted((r.file_name, r.line_no) for r in loaded.collect()) == [("a.csv", 1), ("a.csv", 2)]


@pytest.mark.parametrize("step", [7, 150, 7200])
def test_day_instants_follow_the_day_grid_for_any_step(spark, step):
    days = spark.createDataFrame([(date(2025, 10, 26),), (date(2025, 10, 27),)], "load_day date")
    got = sorted(r.time for r in grid.day_instants(days, [step]).collect())
    spine = sorted(r.time for r in grid.time_spine(spark, date(2025, 10, 26), date(2025, 10, 26), step).collect())
    spine += sorted(r.time for r in grid.time_spine(spark, date(2025, 10, 27), date(2025, 10, 27), step).collect())
    assert got == spine

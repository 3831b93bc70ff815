"""Compaction and time repair keep every row, also when they are stopped at any step and started again."""

import shutil
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from voltarc.operators.archive import with_time_normal
from voltarc.plans.archive import archive_load, read_archive, read_archive_with_partitions
from voltarc.plans.archive_jobs import seed_archive
from voltarc.plans.upkeep import compact_month, repair_times
from voltarc.schemas import ANALOG_EVENT
from voltarc.sources import rewrite
from voltarc.sources.rewrite import file_sizes, packed_tasks

DAYS = [date(2025, 10, 30), date(2025, 10, 31), date(2025, 11, 1)]


def readings(spark, count=240):
    """Made-up readings of three days, some repeated, some without a value or a signal."""
    start = int((datetime(2025, 10, 30) - datetime(1970, 1, 1)).total_seconds())
    rows = [(start + 1080 * k, k, None if k % 7 == 0 else k % 5, None if k % 11 == 0 else k / 3, 0, 0, 1, 0, "A".ljust(25), 10, DAYS[k * 3 // count]) for k in range(count)]
    return spark.createDataFrame(rows + rows[:20], ANALOG_EVENT)


def contents(spark, root):
    return Counter(map(str, read_archive(spark, root, "analog").collect()))


def files(spark, root, month):
    pattern = f"{root}/analog/sub_sys=*/year=*/month={month}/load_day=*"
    return {r.path for r in file_sizes(spark, pattern, f"{root}/analog").collect()}


def scatter(spark, root):
    rows = with_time_normal(readings(spark))
    for part in (rows.where("num_sign < 3"), rows.where("not coalesce(num_sign < 3, false)")):
        seed_archive(part.repartition(4), root, layout="as_is")


def test_compaction_packs_one_month(spark, work_root):
    scatter(spark, work_root)
    before, october, november = contents(spark, work_root), files(spark, work_root, 10), files(spark, work_root, 11)
    assert len(compact_month(spark, work_root, "analog", 2025, 10)) == 2
    assert contents(spark, work_root) == before
    assert len(files(spark, work_root, 10)) == 2 < len(october) and files(spark, work_root, 11) == november
    packed = files(spark, work_root, 10)
    assert compact_month(spark, work_root, "analog", 2025, 10) == [] and files(spark, work_root, 10) == packed



@pytest.mark.parametrize("step,number,done", [("_keep_copy", 1, False), ("_keep_copy", 1, True), ("_record", 1, False), ("_record", 1, True),
                                              ("_put_back", 1, False), ("_put_back", 1, None), ("_put_back", 1, True), ("_record", 2, True)])
def test_stopped_compaction_loses_nothing(spark, work_root, monkeypatch, step, number, done):
    scatter(spark, work_root)
    before, calls, real = contents(spark, work_root), [], getattr(rewrite, step)

    def stop(*args):
        calls.append(step)
        if len(calls) < number:
            return real(*args)
        if done:
            real(*args)
        if done is None:  # as if the stop fell between removing a leaf's files and writing the new ones
            shutil.rmtree(f"{work_root}/analog/sub_sys=10/year=2025/month=10/load_day=2025-10-31")
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(rewrite, step, stop)
    with pytest.raises(RuntimeError):
        compact_month(spark, work_root, "analog", 2025, 10)
    monkeypatch.undo()
    compact_month(spark, work_root, "analog", 2025, 10)
    assert contents(spark, work_root) == before and len(files(spark, work_root, 10)) == 2


def test_a_load_finishes_a_stopped_rewrite_first(spark, work_root, monkeypatch):
    scatter(spark, work_root)
    monkeypatch.setattr(rewrite, "_put_back", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        compact_month(spark, work_root, "analog", 2025, 10)
    monkeypatch.undo()
    new = readings(spark).where((F.col("load_day") == DAYS[0]) & (F.col("num_sign") == 1)).distinct()
    archive_load(new, new.limit(0), work_root, "analog")
    compact_month(spark, work_root, "analog", 2025, 10)
    assert read_archive(spark, work_root, "analog").where(F.col("load_day") == DAYS[0]).count() == new.count()


def test_repaired_times_move_to_their_month(spark, work_root):
    rows = with_time_normal(readings(spark))
    late = F.when(F.col("load_day") == DAYS[1], F.col("time_normal") + F.expr("interval 3 hours")).otherwise(F.col("time_normal"))
    seed_archive(rows.withColumn("time_normal", late), work_root)
    untouched = files(spark, work_root, 10)
    assert {leaf[3] for leaf in repair_times(spark, work_root)} == {DAYS[1]}
    assert contents(spark, work_root) == Counter(map(str, rows.collect()))
    moved = read_archive_with_partitions(spark, work_root, "analog").where("month != month(time_normal)")
    assert moved.count() == 0
    assert {f for f in untouched if "2025-10-30" in f} <= files(spark, work_root, 10)
    assert repair_times(spark, work_root) == []


def test_tasks_follow_sizes():
    first = date(2025, 10, 1)
    sizes = {(10, 2025, 10, first + timedelta(days=k)): s for k, s in enumerate([30, 50, 40, 250, 10])}
    assert list(packed_tasks(sizes, 100).values()) == [(0, 1), (0, 1), (1, 1), (2, 3), (5, 1)]


def test_large_leaves_are_sorted_by_several_tasks():
    from voltarc.sources.rewrite import packed_tasks

    assert packed_tasks({(10, 2025, 10, 1): 100 << 20, (10, 2025, 10, 2): 1 << 20}) == {(10, 2025, 10, 1): (0, 4), (10, 2025, 10, 2): (4, 1)}

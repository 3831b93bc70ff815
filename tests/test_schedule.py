"""Yearly archives and catch-up loads on made-up readings with known outcomes."""

from datetime import date, datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from voltarc.plans.archive import read_archive
from voltarc.plans.schedule import archive_by_year, catch_up, read_year
from voltarc.schemas import ANALOG_EVENT, ANALOG_STATE
from voltarc.sources.rewrite import file_sizes


def second(*when):
    return int(datetime(*when, tzinfo=timezone.utc).timestamp())


def staged(spark, *rows):
    """Events (time, signal, code, sub_sys, load_day) and the same rows as state rows."""
    made = [(t, 0, sign, 1.0, 0, 0, 1, 0, code, sub, day) for t, sign, code, sub, day in rows]
    return spark.createDataFrame(made, ANALOG_EVENT), spark.createDataFrame([(r[0], *r) for r in made], ANALOG_STATE)


def test_each_load_day_goes_to_the_archive_of_its_year(spark, work_root):
    first, second_day, next_year = date(2025, 12, 31), date(2026, 1, 1), date(2026, 6, 1)
    event, state = staged(
        spark, (second(2025, 12, 31, 12), 1, "A", 10, first), (second(2025, 12, 31, 23, 59, 59), 2, "A", 10, first), (second(2025, 9, 30), 3, "A", 10, first),
        (second(2026, 1, 1), 1, "A", 10, second_day), (second(2025, 12, 31, 23, 59, 58), 2, "A", 10, second_day), (None, 3, "A", 10, second_day),
        (second(2026, 12, 31, 23, 59, 59), 1, "A", 10, next_year), (second(2027, 1, 1), 2, "A", 10, next_year), (second(2026, 6, 1), 1, "A" * 26, 80, next_year))
    want = {(10, 2025): (1, 2), (10, 2026): (2, 3), (80, 2026): (0, 0)}
    for _ in range(2):  # a rerun replaces the days
        assert archive_by_year(event, state, work_root, "analog") == want
        assert [r.num_sign for r in read_year(spark, work_root, "analog", 2025).collect()] == [1]
        assert {r.load_day for r in read_year(spark, work_root, "analog", 2026).collect()} == {second_day, next_year}
    with pytest.raises(AnalysisException):
        read_year(spark, work_root, "analog", 2027)
    assert archive_by_year(event.limit(0), state.limit(0), work_root, "analog") == {}


def test_catch_up_loads_only_what_is_missing(spark, work_root):
    days = [date(2025, 11, d) for d in (1, 2, 3)]
    rows = [(second(2025, 11, 1, 5), 1, "A", 10, days[0]), (second(2025, 11, 2, 5), 1, "A", 10, days[1]), (second(2025, 11, 2, 5), 1, "B" * 30, 80, days[1])]
    early = staged(spark, rows[0])
    assert catch_up(*early, work_root, "analog", days[0], days[0]) == {(10, days[0]): "loaded", (80, days[0]): "missing"}
    # The archived day is staged again with another row, which must not get in.
    event, state = staged(spark, *rows, (second(2025, 11, 1, 6), 9, "A", 10, days[0]))
    files = lambda: {r.path for r in file_sizes(spark, f"{work_root}/analog/*/*/*/*", work_root).collect()}
    for status in ("loaded", "kept"):
        got = catch_up(event, state, work_root, "analog", days[0], days[2])
        assert got[10, days[0]] == "kept" and got[10, days[1]] == status and got[10, days[2]] == got[80, days[2]] == "missing"
        assert sorted((r.load_day, r.num_sign) for r in read_archive(spark, work_root, "analog").collect()) == [(days[0], 1), (days[1], 1)]
    before = files()
    done = staged(spark, *rows[:2])
    catch_up(*done, work_root, "analog", days[0], days[2])
    assert files() == before

"""Reruns replace a whole day, archives take other years, and odd CSV lines are set aside."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from voltarc.functions.csv_fields import field_values, value_ok
from voltarc.plans.archive import ArchiveRange, archive_staged, backfill, completed_days, read_archive
from voltarc.plans.daily import run_day
from voltarc.schemas import ANALOG_EVENT, DISCRETE_EVENT_RAW

DAY = date(2026, 3, 2)
YEAR = ArchiveRange(datetime(2026, 1, 1), datetime(2027, 1, 1))


def analog(spark, *rows):
    """Readings (sub_sys, code) at noon of the day."""
    at = int(datetime(2026, 3, 2, 12).timestamp() - datetime(1970, 1, 1).timestamp())
    made = [(at, 0, 7, 1.0, 0, 0, 1, 0, code, sub, DAY) for sub, code in rows]
    return spark.createDataFrame(made, "time int, mcs int, num_sign int, data float, bzone smallint, isevnt smallint, bstate smallint, bsrc smallint, kks_id_signal string, sub_sys int, load_day date").select(ANALOG_EVENT.names)


def counts(report):
    return {r.sub_sys: (r.staged_rows, r.archived_rows) for r in report.collect()}


def test_rerun_replaces_subsystems_without_rows(spark, work_root):
    discrete = spark.createDataFrame([], DISCRETE_EVENT_RAW)
    run = lambda *rows: counts(run_day(spark, analog(spark, *rows), discrete, work_root, DAY, YEAR))
    assert run((10, "A"), (80, "B")) == {10: (1, 1), 80: (1, 1), 16: (0, 0), 85: (0, 0)}
    assert run((10, "A"))[80] == (0, 0)
    assert run((10, "A"), (80, "B"))[80] == (1, 1)
    assert run((10, "A"), (80, "B" * 30))[80] == (0, 0)
    with pytest.raises(AnalysisException):
        archive_staged(spark, work_root, f"{work_root}/archive", "analog", first_day=DAY, last_day=date(2026, 3, 3))


def test_backfill_loads_a_day_that_arrives_late(spark, work_root):
    none = analog(spark).withColumn("time_page", F.col("time"))
    for rows, want in ((analog(spark), 0), (analog(spark, (10, "A")), 1)):
        backfill(spark, {"analog": (rows, none)}, work_root, DAY, DAY, run_name="late", rng=YEAR)
        assert len(completed_days(spark, work_root, "analog", "late")) == want
    assert read_archive(spark, work_root, "analog").count() == 1


def test_long_csv_lines_and_number_suffixes(spark):
    lines = ['"' + "x" * 20000 + '",1', "," * 20000, '"a""b",', 'a"b']
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(field_values(F.col("line"))).collect()]
    assert [None if x is None else len(x) for x in got] == [2, 20001, 2, None] and got[2] == ['a"b', None]
    texts = ["1.5", "1.5d", "2f", "-.5e3", " 7 ", "NaN", "1e", None]
    ok = spark.createDataFrame([(x,) for x in texts], "x string").select(value_ok(F.col("x"), "float")).collect()
    assert [r[0] for r in ok] == [True, False, False, True, True, True, False, True]

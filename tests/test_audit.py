"""Audits of loads on a few made-up rows with results written by hand."""

from datetime import date

from voltarc.operators.archive import with_time_normal
from voltarc.operators.audit import reconcile, selection_audit
from voltarc.schemas import ANALOG_EVENT, SIGNAL_CATALOG

DAY = date(2025, 11, 1)
NOON = 1761998400


def test_selection_audit(spark):
    # Signals 1 to 3 are selected for subsystem 10; 4 has another code, 5 no parameter, 6 another subsystem.
    catalog = [("xEN6a", 1, "А", "P", 10), ("en6", 2, "А", "P", 10), ("EN6", 3, None, "P", 10), ("EX6", 4, "А", "P", 10), ("EN6", 5, "А", None, 10), ("EN6", 6, "А", "P", 80)]
    signals = spark.createDataFrame(catalog + catalog[:3], SIGNAL_CATALOG)
    seen = [1, 1, 1, 2, 4, 5, 5, 6, 7, None]
    readings = spark.createDataFrame([(10, DAY, s) for s in seen] + [(85, DAY, 1)], "sub_sys int, load_day date, num_sign long")
    assert sorted(map(tuple, selection_audit(readings, signals).collect())) == [(10, DAY, 3, 2, 1, 4, 2), (85, DAY, 0, 0, 0, 1, 0)]


def test_reconcile(spark):
    row = lambda time, data, code="A": (time, 0, 1, data, 0, 0, 1, 0, code, 10, DAY)
    nan = float("nan")
    event = spark.createDataFrame([row(NOON, 1.0), row(NOON, 1.0, "A  "), row(NOON, nan), row(NOON + 1, None), row(5, 1.0), row(None, 1.0), row(NOON, 2.0, "L" * 26)], ANALOG_EVENT)
    state = spark.createDataFrame([row(NOON + 2, 1.0)], ANALOG_EVENT)
    held = [row(NOON, 1.0, "A".ljust(25)), row(NOON, nan), row(NOON, nan), row(NOON + 9, 1.0)]
    archived = with_time_normal(spark.createDataFrame(held + [(*row(NOON, 1.0)[:-1], date(2025, 11, 2))], ANALOG_EVENT))
    assert [tuple(r) for r in reconcile(event, state, archived).collect()] == [(10, DAY, 4, 3, 2, 1)]

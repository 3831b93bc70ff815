"""Loads that write several tables read each input row once."""

from datetime import date

import pytest

from voltarc.plans import staging
from voltarc.plans.archive import archive_load, backfill
from voltarc.plans.daily import run_day
from voltarc.tables import read_table

DAY = date(2025, 10, 27)


@pytest.fixture()
def counted(spark, small_folder):
    """Reads a table and counts the rows that pass by, however often they do."""
    total = spark.sparkContext.accumulator(0)

    def read(name, condition):
        def count(batches):
            for batch in batches:
                total.add(batch.num_rows)
                yield batch

        rows = read_table(spark, small_folder, name).where(condition)
        read.expected += rows.count()
        return rows.mapInArrow(count, rows.schema)

    read.expected, read.total = 0, total
    return read


@pytest.mark.parametrize("load", [
    lambda spark, read, root: archive_load(read("analog_event", "sub_sys in (10, 80)"), read("analog_state", "sub_sys in (10, 80)"), root, "analog"),
    lambda spark, read, root: backfill(spark, {"discrete": (read("discrete_event", "sub_sys = 16"), read("discrete_state", "sub_sys = 16"))}, root, DAY, DAY),
    lambda spark, read, root: staging.stage_analog_events(read("analog_event", "sub_sys = 10"), root),
    lambda spark, read, root: staging.stage_discrete(read("discrete_state", "sub_sys = 85").drop("time_page"), root),
    lambda spark, read, root: run_day(spark, read("analog_event", f"load_day = '{DAY}'"), read("discrete_event", f"load_day = '{DAY}'"), root, DAY),
], ids=["archive", "backfill", "analog events", "discrete", "daily run"])
def test_inputs_are_read_once(spark, work_root, counted, load):
    load(spark, counted, work_root)
    assert 0 < counted.total.value == counted.expected

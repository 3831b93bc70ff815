"""Source helpers: range splits of remote reads and declared-schema scans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from voltarc.plans import catalog_jobs, staging_jobs
from voltarc.sources.jdbc import range_predicates
from voltarc.tables import read_table


def test_range_predicates_cover_every_row_once(spark, small_folder):
    state = read_table(spark, small_folder, "analog_state").select("time")
    state = state.unionByName(spark.createDataFrame([(None,)], "time int"))
    bounds = state.agg(F.min("time"), F.max("time")).first()
    for n in (1, 3, 8):
        preds = range_predicates("time", bounds[0], bounds[1], n)
        parts = [state.where(F.expr(p)) for p in preds]
        assert sum(p.count() for p in parts) == state.count()
        assert reduce(lambda a, b: a.unionByName(b), parts).exceptAll(state).count() == 0


def test_external_scan_returns_only_declared_columns(spark, small_folder):
    df = staging_jobs.external_table_scan(spark, small_folder)
    assert df.columns == ["time", "mcs", "num_sign", "data", "bzone", "isevnt", "bstate", "bsrc", "kks_id_signal"]
    assert df.count() == read_table(spark, small_folder, "analog_state").count()


def test_catalog_scan_keeps_values_as_stored(spark, small_folder):
    df = catalog_jobs.catalog_scan(spark, small_folder)
    assert [f.dataType.simpleString() for f in df.schema] == ["string", "bigint", "string", "string", "int"]
    raw = spark.read.parquet(f"{small_folder}/signal_catalog.parquet")
    assert df.exceptAll(raw.select(*df.columns)).count() == 0 and df.count() == raw.count()

"""Publishing a load day's staged tables together.

Plain Parquet folders cannot swap several tables atomically, so each publish
writes a complete new version of the day's event, state and page-index tables
into its own folder, and only then appends one commit record per day to a
commit log. Readers resolve a day through the log's latest record, so they
see either all old tables or all new ones, never a mix; a publish that stops
before its commit leaves an unreferenced folder and changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import small_side
from ..sources.store import zstd_writer

COMMITS_SCHEMA = "sub_sys int, load_day date, version string, committed_at timestamp_ntz"


def _versions_root(root: str, kind: str) -> str:
    return f"{root.rstrip('/')}/versions/{kind}"


def publish(tables: dict[str, DataFrame], root: str, keys: Iterable[tuple[int, date]]) -> str:
    """Write a new version of every table (partitioned by sub_sys, load_day), then commit ``keys``."""
    version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    spark = None
    for kind, df in tables.items():
        spark = df.sparkSession
        # Rebalance lets adaptive execution split a hot day over several tasks.
        out = df.hint("rebalance", "sub_sys", "load_day").sortWithinPartitions("sub_sys", "load_day")
        zstd_writer(out).partitionBy("sub_sys", "load_day").mode("overwrite").parquet(
            f"{_versions_root(root, kind)}/version={version}"
        )
    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    rows = [(s, d, version, now) for s, d in sorted(set(keys))]
    # One small file per publish: it appears at once when the write commits.
    spark.createDataFrame(rows, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_commits")
    return version


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """Latest committed version per (sub_sys, load_day)."""
    try:
        commits = spark.read.schema(COMMITS_SCHEMA).parquet(f"{root.rstrip('/')}/_commits")
    except AnalysisException:
        commits = spark.createDataFrame([], COMMITS_SCHEMA)
    return commits.groupBy("sub_sys", "load_day").agg(F.max("version").alias("version"))


def read_published(spark: SparkSession, root: str, kind: str, schema: StructType, versions: DataFrame | None = None) -> DataFrame:
    """Rows of ``kind`` as published: for each day, only its committed version.

    Pass the same ``versions``, from ``current_versions``, to the reads of
    several tables, so that a publish in between cannot mix their versions.
    """
    versions = current_versions(spark, root) if versions is None else versions
    from pyspark.sql.types import StringType, StructField

    full = StructType(list(schema.fields) + [StructField("version", StringType(), True)])
    base = _versions_root(root, kind)
    try:
        rows = spark.read.schema(full).option("basePath", base).parquet(base)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    # Named as literals (at most one per published day), the versions let Spark skip the folders of all others.
    wanted = [r.version for r in versions.select("version").distinct().collect()]
    return rows.where(F.col("version").isin(wanted)).join(small_side(versions), ["sub_sys", "load_day", "version"], "left_semi").select(
        *[f.name for f in schema.fields]
    )

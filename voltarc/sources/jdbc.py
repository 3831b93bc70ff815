"""Typed reads of remote staged tables over JDBC, split into parallel time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """WHERE clauses that split ``column`` into ``num_partitions`` ranges covering every row.

    The first range is open below and also takes NULLs, the last is open
    above, so each row, NULL included, falls in exactly one range.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if num_partitions == 1 or upper <= lower:
        return ["1 = 1"]
    width = max(1, (upper - lower) // num_partitions)
    bounds = [lower + i * width for i in range(1, num_partitions)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def external_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    partition_column: str = "time",
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 8,
    fetchsize: int = 1000,
    properties: dict | None = None,
) -> DataFrame:
    """Read the declared columns of a remote table, one task per range of ``partition_column``.

    Only the declared columns are selected, and each is cast to its declared
    type, so remote types (e.g. SMALLINT returned as INT) never leak through.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetchsize))
    cols = ", ".join(f.name for f in schema.fields)
    query = f"(SELECT {cols} FROM {table}) remote"
    if lower is None or upper is None:
        preds = ["1 = 1"]
    else:
        preds = range_predicates(partition_column, lower, upper, num_partitions)
    df = spark.read.jdbc(url, query, predicates=preds, properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def file_table_scan(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The same typed read for a table exported to files: only declared columns reach the scan."""
    return spark.read.schema(schema).format(fmt).load(path).select(*[f.name for f in schema.fields])

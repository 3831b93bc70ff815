"""Readers of the input tables held as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))

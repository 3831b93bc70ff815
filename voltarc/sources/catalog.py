"""Reading the signal catalog from files or from a database table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import SIGNAL_CATALOG, columns_of


def catalog_scan(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Every catalog row as stored, under the declared five-column schema.

    ``fmt="parquet"`` (or any file format) reads ``source`` as a path;
    ``fmt="jdbc"`` reads table ``source`` with the connection ``options``
    (``url``, ``user``, ...). JDBC types are mapped by ``customSchema`` and
    then cast, so the result never depends on the database's inference.
    """
    if fmt == "jdbc":
        opts = dict(options or {})
        opts.setdefault("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SIGNAL_CATALOG))
        df = spark.read.format("jdbc").options(**opts).option("dbtable", source).load()
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SIGNAL_CATALOG])
    reader = spark.read.schema(SIGNAL_CATALOG)
    if options:
        reader = reader.options(**options)
    return reader.format(fmt).load(source).select(*columns_of(SIGNAL_CATALOG))

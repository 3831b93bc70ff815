"""Declared schemas of every table the jobs read or write.

Every reader passes one of these schemas instead of inferring types, so a
missing or retyped column fails loudly and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Reading columns of the analog family, in staging order.
ANALOG_READING_COLUMNS = [
    "time", "mcs", "num_sign", "data", "bzone", "isevnt", "bstate", "bsrc", "kks_id_signal",
]
# Reading columns of the discrete family, in staging order (mixed-case names kept).
DISCRETE_READING_COLUMNS = [
    "time", "Mcs", "num_sign", "data", "Pr", "bstate", "bsrc", "kks_id_signal",
]
LOAD_KEYS = ["sub_sys", "load_day"]

ANALOG_READING = _struct(
    ("time", IntegerType()), ("mcs", IntegerType()), ("num_sign", IntegerType()),
    ("data", FloatType()), ("bzone", ShortType()), ("isevnt", ShortType()),
    ("bstate", ShortType()), ("bsrc", ShortType()), ("kks_id_signal", StringType()),
)
DISCRETE_READING = _struct(
    ("time", IntegerType()), ("Mcs", IntegerType()), ("num_sign", IntegerType()),
    ("data", ShortType()), ("Pr", ShortType()), ("bstate", ShortType()),
    ("bsrc", ShortType()), ("kks_id_signal", StringType()),
)
# Discrete readings as they arrive before narrowing: every number 64-bit.
DISCRETE_RAW_READING = _struct(
    ("time", LongType()), ("Mcs", LongType()), ("num_sign", LongType()),
    ("data", LongType()), ("Pr", LongType()), ("bstate", LongType()),
    ("bsrc", LongType()), ("kks_id_signal", StringType()),
)

_KEYS = [("sub_sys", IntegerType()), ("load_day", DateType())]


def with_keys(reading: StructType) -> StructType:
    """The reading schema followed by ``sub_sys`` and ``load_day``."""
    return StructType(list(reading.fields) + [StructField(n, t, True) for n, t in _KEYS])


def with_page(reading: StructType, page_type=IntegerType()) -> StructType:
    """The reading schema with a leading ``time_page`` column."""
    return StructType([StructField("time_page", page_type, True)] + list(reading.fields))


def with_time_normal(reading: StructType) -> StructType:
    """The reading schema with ``time_normal`` placed second, as archived."""
    fields = list(reading.fields)
    return StructType(fields[:1] + [StructField("time_normal", TimestampNTZType(), True)] + fields[1:])


SIGNAL_CATALOG = _struct(
    ("kks_id_signal", StringType()), ("signal_indx", LongType()), ("dimension", StringType()),
    ("kks_id_param", StringType()), ("sub_sys", IntegerType()),
)
UNIT_BANDS = _struct(("dimension", StringType()), ("low", DoubleType()), ("high", DoubleType()))

ANALOG_EVENT = with_keys(ANALOG_READING)
ANALOG_STATE = with_keys(with_page(ANALOG_READING))
DISCRETE_EVENT_RAW = with_keys(DISCRETE_RAW_READING)
DISCRETE_STATE_RAW = with_keys(with_page(DISCRETE_RAW_READING, LongType()))
DISCRETE_EVENT = with_keys(DISCRETE_READING)
DISCRETE_STATE = with_keys(with_page(DISCRETE_READING))
ANALOG_ARCHIVE = with_keys(with_time_normal(ANALOG_READING))
DISCRETE_ARCHIVE = with_keys(with_time_normal(DISCRETE_READING))
CSV_LINES = _struct(("file_name", StringType()), ("line_no", LongType()), ("line", StringType()))
PAGE_INDEX = _struct(("time_page", IntegerType()), ("sub_sys", IntegerType()), ("load_day", DateType()))

# Input tables by name, as found in a folder of Parquet files.
TABLES: dict[str, StructType] = {
    "signal_catalog": SIGNAL_CATALOG,
    "unit_bands": UNIT_BANDS,
    "analog_event": ANALOG_EVENT,
    "analog_state": ANALOG_STATE,
    "discrete_event": DISCRETE_EVENT_RAW,
    "discrete_state": DISCRETE_STATE_RAW,
    "analog_csv_lines": CSV_LINES,
    "analog_archive": ANALOG_ARCHIVE,
}


def columns_of(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]

"""Catalog jobs over a folder of tables: scans, signal selection, counts and unit bands.

Each job takes (spark, folder) and returns a DataFrame. The ``*_SQL``
constants state the same results as plain SQL over the tables, used by the
tests as an independent statement of what each job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as cat
from ..sources.catalog import catalog_scan as read_catalog
from ..tables import read_table, table_path

_SELECTED = """
SELECT kks_id_signal, signal_indx, dimension, kks_id_param, sub_sys
FROM signal_catalog
WHERE kks_id_param IS NOT NULL AND (
      (sub_sys IN (10, 16) AND kks_id_signal {op} '%EN6%')
   OR (sub_sys IN (80, 85) AND kks_id_signal {op} '%%'))
"""
SELECTED_SIGNALS_SQL = _SELECTED.format(op="ILIKE")
SELECTED_SIGNALS_CASE_SENSITIVE_SQL = _SELECTED.format(op="LIKE")

PROJECTED_SIGNALS_SQL = """
SELECT kks_id_signal, CAST(signal_indx AS INTEGER) AS num_sign, dimension FROM signal_catalog
"""

CATALOG_ROWS_SQL = """
SELECT kks_id_signal, signal_indx, dimension, kks_id_param, sub_sys FROM signal_catalog
"""

UNIT_BANDS_OF_SIGNALS_SQL = """
SELECT c.kks_id_signal, c.signal_indx, c.dimension,
       CAST(coalesce(b.low, 10.0) AS DOUBLE) AS low, CAST(coalesce(b.high, 20.0) AS DOUBLE) AS high
FROM signal_catalog c LEFT JOIN unit_bands b ON c.dimension = b.dimension
"""

CODE_CONFLICTS_SQL = """
SELECT code_norm, CAST(count(DISTINCT signal_indx) AS BIGINT) AS signal_count,
       min(signal_indx) AS min_indx, max(signal_indx) AS max_indx
FROM (SELECT upper(trim(kks_id_signal, ' ')) AS code_norm, signal_indx FROM signal_catalog) t
WHERE code_norm IS NOT NULL AND code_norm <> ''
GROUP BY code_norm
HAVING count(DISTINCT signal_indx) > 1
"""

_PROFILE_COUNTS = """
WITH p(sub_sys, pattern, points) AS (VALUES (10, '%EN6%', 17280), (16, '%EN6%', 24), (80, '%%', 576), (85, '%%', 24)),
counts AS (
  SELECT CAST(p.sub_sys AS INTEGER) AS sub_sys, p.points,
         CAST(count(DISTINCT CASE WHEN c.kks_id_signal ILIKE p.pattern THEN c.signal_indx END) AS BIGINT) AS signals,
         CAST(count(DISTINCT CASE WHEN c.kks_id_signal LIKE p.pattern THEN c.signal_indx END) AS BIGINT) AS signals_case_sensitive
  FROM p LEFT JOIN signal_catalog c ON c.sub_sys = p.sub_sys AND c.kks_id_param IS NOT NULL
  GROUP BY p.sub_sys, p.points)
"""
SIGNAL_COUNTS_SQL = _PROFILE_COUNTS + "SELECT sub_sys, signals, signals_case_sensitive FROM counts"
EXPECTED_DAILY_VOLUME_SQL = _PROFILE_COUNTS + """
SELECT sub_sys, signals,
       CAST(CASE WHEN sub_sys = 80 THEN 0 ELSE signals * points END AS BIGINT) AS event_rows,
       CAST(signals * points AS BIGINT) AS state_rows,
       CAST(CASE WHEN sub_sys = 10 THEN CASE WHEN signals > 0 THEN points ELSE 0 END
                 WHEN sub_sys = 80 THEN 17280 ELSE points END AS BIGINT) AS page_rows,
       CAST(signals * points AS BIGINT) AS archive_rows
FROM counts
"""


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The signal catalog as stored, read under its declared schema."""
    return read_catalog(spark, table_path(folder, "signal_catalog"))


def select_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each subsystem profile selects, matching codes ignoring case (one catalog pass)."""
    return cat.select_profile_signals(read_table(spark, folder, "signal_catalog"), case_sensitive=False)


def select_signals_case_sensitive(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each subsystem profile selects, matching codes with case significant."""
    return cat.select_profile_signals(read_table(spark, folder, "signal_catalog"), case_sensitive=True)


def project_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Code, number as ``num_sign`` and unit of every catalog row."""
    return cat.project_signals(read_table(spark, folder, "signal_catalog"))


def unit_band_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog row with its unit's value band (10..20 for unknown units)."""
    catalog = read_table(spark, folder, "signal_catalog").select("kks_id_signal", "signal_indx", "dimension")
    return cat.unit_band_lookup(catalog, read_table(spark, folder, "unit_bands"))


def catalog_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised codes registered under more than one signal number."""
    return cat.code_conflicts(read_table(spark, folder, "signal_catalog"))


def signal_counts_per_subsystem(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct signals per subsystem profile, ignoring case and case-sensitive."""
    return cat.signal_counts(read_table(spark, folder, "signal_catalog"))


def expected_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows one day of staging and archiving should produce per subsystem."""
    return cat.expected_daily_volume(read_table(spark, folder, "signal_catalog"))

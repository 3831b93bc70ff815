"""Signal selection from the catalog and unit-band lookup.

The catalog is the signal dimension. It is small next to the readings, but it
still grows with the plant, so every step here stays a distributed plan; only
the eight-row unit-band table is broadcast, behind a size check.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..profiles import DEFAULT_BAND, PROFILES, Profile
from ..schemas import columns_of, SIGNAL_CATALOG
from ..session import small_side


def code_matches(pattern: str, case_sensitive: bool = False, code: str = "kks_id_signal") -> Column:
    """SQL ``LIKE`` of the code; NULL codes never match, blanks are ordinary characters."""
    c = F.col(code)
    return c.like(pattern) if case_sensitive else c.ilike(pattern)


def profile_condition(profile: Profile, case_sensitive: bool = False) -> Column:
    return (
        (F.col("sub_sys") == F.lit(profile.sub_sys))
        & F.col("kks_id_param").isNotNull()
        & F.coalesce(code_matches(profile.pattern, case_sensitive), F.lit(False))
    )


def any_profile_condition(profiles: Iterable[Profile], case_sensitive: bool = False) -> Column:
    cond = F.lit(False)
    for p in profiles:
        cond = cond | profile_condition(p, case_sensitive)
    return cond


def select_signals(catalog: DataFrame, sub_sys: int, pattern: str, case_sensitive: bool = False) -> DataFrame:
    """Catalog rows of one subsystem whose code matches ``pattern`` and whose parameter is configured."""
    profile = Profile(sub_sys, "", pattern, 1)
    return catalog.where(profile_condition(profile, case_sensitive))


def select_profile_signals(
    catalog: DataFrame, sub_systems: Iterable[int] | None = None, case_sensitive: bool = False
) -> DataFrame:
    """Rows selected by any of the given subsystem profiles, in one pass over the catalog."""
    profiles = [PROFILES[s] for s in (sub_systems or PROFILES)]
    return catalog.where(any_profile_condition(profiles, case_sensitive))


def project_signals(catalog: DataFrame) -> DataFrame:
    """Code, number (renamed ``num_sign``) and unit of each catalog row."""
    return catalog.select(
        "kks_id_signal", F.col("signal_indx").cast("int").alias("num_sign"), "dimension"
    )


def distinct_signals(selected: DataFrame) -> DataFrame:
    """One row per selected signal; catalog rows sharing a number are copies."""
    return selected.select(*columns_of(SIGNAL_CATALOG)).distinct()


def unit_band_lookup(catalog: DataFrame, bands: DataFrame, default=DEFAULT_BAND) -> DataFrame:
    """Attach ``low`` and ``high`` by exact unit match, with a fallback band.

    Matching is exact: case, blanks and script count, and NULL units match
    nothing. The band table holds one row per unit; it is broadcast only after
    its row count is checked.
    """
    b = bands.select(F.col("dimension").alias("_band_unit"), F.col("low").alias("_low"), F.col("high").alias("_high"))
    joined = catalog.join(small_side(b, 100_000), F.col("dimension") == F.col("_band_unit"), "left")
    return joined.select(
        *catalog.columns,
        F.coalesce(F.col("_low"), F.lit(float(default[0]))).alias("low"),
        F.coalesce(F.col("_high"), F.lit(float(default[1]))).alias("high"),
    )


def profile_table(spark) -> DataFrame:
    """One row per subsystem profile: sub_sys, pattern and points per day."""
    rows = [(p.sub_sys, p.pattern, p.points_per_day) for p in sorted(PROFILES.values(), key=lambda p: p.sub_sys)]
    return spark.createDataFrame(rows, "sub_sys int, pattern string, points_per_day bigint")


def signal_counts(catalog: DataFrame) -> DataFrame:
    """Distinct selected signals per profile, ignoring case and with case significant.

    Every profile appears, with zero counts when nothing matches. The catalog
    is filtered once; the per-profile counts are a two-level aggregate.
    """
    profiles = list(PROFILES.values())
    ci = any_profile_condition(profiles, False)
    cs = any_profile_condition(profiles, True)
    counted = (
        catalog.where(ci)
        .groupBy("sub_sys")
        .agg(
            F.countDistinct("signal_indx").alias("signals"),
            F.countDistinct(F.when(cs, F.col("signal_indx"))).alias("signals_case_sensitive"),
        )
    )
    spark = catalog.sparkSession
    return (
        profile_table(spark)
        .join(F.broadcast(counted), "sub_sys", "left")  # at most one row per profile
        .select(
            "sub_sys",
            F.coalesce("signals", F.lit(0)).cast("bigint").alias("signals"),
            F.coalesce("signals_case_sensitive", F.lit(0)).cast("bigint").alias("signals_case_sensitive"),
        )
    )


def expected_daily_volume(catalog: DataFrame) -> DataFrame:
    """Rows one day of staging and archiving produces per subsystem profile.

    Subsystem 80 stages no events and copies the 17,280-page index of
    subsystem 10; the discrete subsystems always write 24 hourly pages.
    """
    counts = signal_counts(catalog).select("sub_sys", "signals")
    points = F.col("points_per_day")
    signals = F.col("signals")
    analog_pages = PROFILES[10].points_per_day
    spark = catalog.sparkSession
    return (
        profile_table(spark)
        .join(counts, "sub_sys")
        .select(
            "sub_sys",
            signals,
            F.when(F.col("sub_sys") == 80, F.lit(0)).otherwise(signals * points).cast("bigint").alias("event_rows"),
            (signals * points).cast("bigint").alias("state_rows"),
            F.when(F.col("sub_sys") == 10, F.when(signals > 0, points).otherwise(F.lit(0)))
            .when(F.col("sub_sys") == 80, F.lit(analog_pages))
            .otherwise(points)
            .cast("bigint")
            .alias("page_rows"),
            (signals * points).cast("bigint").alias("archive_rows"),
        )
    )


def code_conflicts(catalog: DataFrame) -> DataFrame:
    """Codes that name several signals once case and surrounding blanks are ignored."""
    norm = F.upper(F.trim(F.col("kks_id_signal")))
    return (
        catalog.select(norm.alias("code_norm"), "signal_indx")
        .where(F.col("code_norm").isNotNull() & (F.col("code_norm") != ""))
        .groupBy("code_norm")
        .agg(
            F.countDistinct("signal_indx").alias("signal_count"),
            F.min("signal_indx").alias("min_indx"),
            F.max("signal_indx").alias("max_indx"),
        )
        .where(F.col("signal_count") > 1)
    )

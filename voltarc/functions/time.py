"""Conversions between Unix seconds and zone-less wall-clock timestamps.

Every conversion is anchored on the zone-less epoch, so results never depend
on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch() -> Column:
    """The zone-less epoch, 1970-01-01 00:00:00."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_time_normal(seconds, tz: str = "UTC") -> Column:
    """Wall clock of a Unix second in zone ``tz``, as ``TIMESTAMP_NTZ`` (NULL stays NULL)."""
    utc = F.timestamp_add("SECOND", _col(seconds), epoch())
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def to_epoch_seconds(ts) -> Column:
    """Whole seconds from the epoch to a zone-less timestamp read as UTC, floored."""
    micros = F.timestamp_diff("MICROSECOND", epoch(), _col(ts))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def ntz_literal(moment: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{moment.isoformat(sep=' ')}'")


def day_start_seconds(day) -> Column:
    """Unix seconds of midnight UTC starting a ``DATE``."""
    return F.unix_date(_col(day)).cast("bigint") * F.lit(SECONDS_PER_DAY)


def utc_day(seconds) -> Column:
    """UTC calendar day of a Unix second."""
    return F.to_date(to_time_normal(seconds))


def hour_page(seconds) -> Column:
    """Start of the hour a Unix second falls in."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(3600))

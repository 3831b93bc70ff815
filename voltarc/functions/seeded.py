"""Seeded, partition-independent pseudo-random values.

``rand(seed)`` depends on how rows are split into partitions, so stand-in
values are derived instead from a hash of the seed and the row's own keys:
the first 15 hex digits of ``md5(seed:key1:key2...)`` read as a non-negative
64-bit integer. Any engine with md5 reproduces the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_hash(seed: int, *keys) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_offset(seed: int, width: int, *keys) -> Column:
    """A whole number in ``[0, width)`` drawn from the seed and keys."""
    return F.pmod(seeded_hash(seed, *keys), F.lit(width))


def seeded_in_band(low, high, seed: int, *keys, decimals: int = 4) -> Column:
    """A value between ``low`` and ``high`` inclusive at ``decimals`` places, as FLOAT.

    Bounds are scaled to integers by 10^decimals, so the draw is an exact
    integer choice and the two bounds themselves can come out.
    """
    scale = 10**decimals
    lo = F.round(_col(low) * F.lit(scale)).cast("bigint")
    hi = F.round(_col(high) * F.lit(scale)).cast("bigint")
    k = F.pmod(seeded_hash(seed, *keys), hi - lo + F.lit(1))
    return ((lo + k) / F.lit(float(scale))).cast("float")

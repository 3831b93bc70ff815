"""Fixed-width signal codes.

The archive stores codes as 25-character blank-padded values. Trailing blanks
are not significant; leading blanks and case are. A code that is longer than
the width once trailing blanks are removed cannot be stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..profiles import CODE_WIDTH


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_fits(code="kks_id_signal", width: int = CODE_WIDTH) -> Column:
    """True when the code is NULL or fits ``width`` once trailing blanks are removed."""
    c = _col(code)
    return c.isNull() | (F.length(F.rtrim(c)) <= F.lit(width))


def padded_code(code="kks_id_signal", width: int = CODE_WIDTH) -> Column:
    """Right-pad a fitting code to ``width``; only valid for codes that fit."""
    return F.rpad(F.rtrim(_col(code)), width, " ")


def fixed_width_code(code="kks_id_signal", width: int = CODE_WIDTH) -> Column:
    """Padded code, failing the query on a code that does not fit."""
    c = _col(code)
    return F.when(
        ~code_fits(c, width),
        F.raise_error(F.concat(F.lit(f"signal code longer than {width} characters: "), c)),
    ).otherwise(padded_code(c, width))


def comparable_code(code="kks_id_signal", width: int = CODE_WIDTH) -> Column:
    """Code without trailing blanks, padded when shorter than ``width``; long codes kept whole."""
    trimmed = F.rtrim(_col(code))
    return F.when(F.length(trimmed) < F.lit(width), F.rpad(trimmed, width, " ")).otherwise(trimmed)

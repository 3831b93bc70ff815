"""Parsing of headerless CSV reading lines with built-in expressions.

A line follows standard CSV: comma separator; a field may be wrapped in
double quotes, inside which commas are literal and a doubled quote stands for
one quote; a trailing carriage return ends the line; an empty unquoted field
is NULL while a quoted empty field is an empty string. Parsing stays inside
the JVM (regular expressions and casts), so it runs in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .codes import code_fits, padded_code

# Possessive quantifiers: no backtracking, so fields and lines of any length match without deep recursion.
_QUOTED = '"(?:[^"]++|"")*+"'
_PLAIN = '[^,"]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
# A whole line of well-formed fields.
WELL_FORMED = f"^{_FIELD}(?:,{_FIELD})*+$"
# One field preceded by its separator; matched over "," + line, so every field has one.
FIELD_WITH_SEPARATOR = f",({_FIELD})"

# Field names and target types of one analog reading line, in file order.
ANALOG_CSV_FIELDS = [
    ("time", "int"), ("mcs", "int"), ("num_sign", "int"), ("data", "float"),
    ("bzone", "smallint"), ("isevnt", "smallint"), ("bstate", "smallint"), ("bsrc", "smallint"),
    ("kks_id_signal", "code"),
]


def without_line_end(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def split_fields(clean: Column) -> Column:
    """Raw field texts of a well-formed line, quotes still on (linear-time extraction)."""
    return F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(FIELD_WITH_SEPARATOR), 1)


def field_value(raw: Column) -> Column:
    """Field text as loaded: unquoted and un-doubled, NULL for an empty unquoted field."""
    quoted = raw.startswith('"')
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - F.lit(2)), '""', '"')
    return F.when(quoted, inner).when(raw == F.lit(""), F.lit(None).cast("string")).otherwise(raw)


def field_values(clean: Column) -> Column:
    """All field texts of a line as loaded, or NULL when the line is not well-formed CSV."""
    return F.when(clean.rlike(WELL_FORMED), F.transform(split_fields(clean), field_value))


# Spark's cast would also take Java's type suffixes, as in ``1.5d``.
_FLOAT = r"(?i)^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)\s*$"


def _cast(text: Column, target: str) -> Column:
    value = text.try_cast(target)
    return F.when(text.rlike(_FLOAT), value) if target in ("float", "double") else value


def typed(text: Column, target: str) -> Column:
    if target == "code":
        return F.when(code_fits(text), padded_code(text))
    return _cast(text, target)


def value_ok(text: Column, target: str) -> Column:
    """True when the field is NULL or parses as its type (codes: fit the width)."""
    if target == "code":
        return code_fits(text)
    return text.isNull() | _cast(text, target).isNotNull()

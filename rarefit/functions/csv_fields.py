"""Strict CSV parsing for lines stored in a string column.

``from_csv`` maps fields by position and silently repairs stray quotes. These expressions support per-file
headers and detect malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_NUMBER = r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf)\z"
_INTEGER = r"\A[+-]?[0-9]++\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; null unless every quote encloses a whole field or is doubled inside one."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def is_null_token(field: Column) -> Column:
    return field.isin(*NULL_TOKENS)


def is_number(field: Column) -> Column:
    """True for an ASCII decimal with optional sign and exponent, ``inf`` or ``-inf``. Whitespace is not trimmed."""
    return field.rlike(_NUMBER)


def is_integer(field: Column) -> Column:
    """True for a number with no decimal point or exponent that fits in a 64-bit integer."""
    return field.rlike(_INTEGER) & field.try_cast("bigint").isNotNull()

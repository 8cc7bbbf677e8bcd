"""Strict parsing of string columns. Parsers return null for invalid input and never raise.

Spark's casts are lenient: they accept `7d` and `NaN` as numbers and `2026-3` as a date. A regex
therefore validates the format, and the cast validates the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_TIME = _DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_empty(text: Column) -> Column:
    """Check whether a string is null or empty."""
    return text.isNull() | (text == "")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only Unicode whitespace."""
    return text.isNull() | is_full_match(text, r"(?U)\s*")


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, ignoring surrounding spaces."""
    trimmed = F.trim(text)
    return F.when(is_full_match(trimmed, _DATE), trimmed.try_cast("date"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign, ignoring surrounding spaces."""
    trimmed = F.trim(text)
    return F.when(is_full_match(trimmed, _INTEGER), trimmed.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point, exponent and surrounding spaces."""
    trimmed = F.trim(text)
    number = F.when(is_full_match(trimmed, _DECIMAL), trimmed.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp with seconds, as UTC unless it has an offset (up to 18 hours)."""
    text_with_offset = F.when(
        is_full_match(text, _DATE_TIME), F.concat(text, F.lit("Z"))
    ).when(is_full_match(text, _DATE_TIME + _ZONE), text)
    return text_with_offset.try_cast("timestamp")


_PARSERS = {
    "date": parse_date,
    "bigint": parse_integer,
    "double": parse_decimal,
    "timestamp": parse_instant,
}


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse text as the given SQL type. The `string` type returns the input unchanged."""
    return text if sql_type == "string" else _PARSERS[sql_type](text)

"""Strict parsers for string columns. Malformed input returns null regardless of the session's ANSI mode."""

import string
import sys

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate, trim, when

# Spark's casts alone are too lenient: they parse "2024" as a date, and "1d" or "Infinity" as numbers.
DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring surrounding spaces and any time suffix."""
    return regexp_extract(text, rf"\A *({DATE_PATTERN})(?: *\z|[ T]\d)", 1).try_cast(
        "date"
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, ignoring surrounding spaces."""
    number = text.try_cast("double")
    # Nearly all values are a few digits and a decimal point, which cannot overflow and need no further validation.
    fast_path = when(full_match(text, "[.0-9]{1,300}+"), number)
    return fast_path.when(
        full_match(text, f" *{DECIMAL_PATTERN} *"), finite_or_null(number)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a string in the exact format ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone."""
    return when(
        full_match(text, f"{DATE_PATTERN} {TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, since Spark would otherwise compare them like ordinary numbers."""
    return when(number.between(-sys.float_info.max, sys.float_info.max), number)


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters for case-insensitive comparison."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)

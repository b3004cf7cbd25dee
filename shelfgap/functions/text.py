"""Cleaning and parsing of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"[0-9]+\.?[0-9]*|\.[0-9]+"
_UNIT_INTERVAL_NUMBER = r"0*(\.[0-9]*)?|0*1(\.0*)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text``, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def normalize_tenant_name(raw_name: Column) -> Column:
    """Normalize a tenant list entry by lowercasing it and removing hyphens and spaces."""
    return F.translate(F.lower(raw_name), "- ", "")


def clean_product_code(code: Column) -> Column:
    """Remove tabs and trim surrounding spaces from ``code``. Other whitespace is treated as part of the code."""
    return F.trim(F.translate(code, "\t", ""))


def parse_positive_integer(text: Column) -> Column:
    """Parse a string of ASCII digits as a positive integer, returning null for zero or invalid input."""
    return F.when(is_full_match(text, "0*[1-9][0-9]*"), text.try_cast("int"))


def decimal_text_or_null(text: Column) -> Column:
    """Return ``text`` if it consists of ASCII digits with at most one decimal point, otherwise null."""
    return F.when(is_full_match(text, _DECIMAL_NUMBER), text)


def fraction_text_or_null(text: Column) -> Column:
    """Return ``text`` if it is a decimal number in [0, 1], otherwise null."""
    return F.when(
        is_full_match(text, _UNIT_INTERVAL_NUMBER), decimal_text_or_null(text)
    )

"""Helpers for tokenizing lines, splitting lists and formatting records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    collate,
    concat,
    lit,
    lower,
    rtrim,
    split,
    when,
)

WHITESPACE = " \t\r\n"


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` would depend on each executor's locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def all_words(line: Column) -> Column:
    """Lowercase a line and split it on single spaces. Empty tokens are kept, so n spaces yield n + 1 tokens."""
    return split(lower_case(line), " ", -1)


def trimmed_words(line: Column) -> Column:
    """Return ``all_words`` without trailing empty tokens.

    A line of only spaces yields null, while an empty line yields one empty token.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), all_words(trimmed))


def nonempty_words(line: Column) -> Column:
    """Return ``all_words`` without any empty tokens."""
    return array_remove(all_words(line), "")


def list_elements(value: Column) -> Column:
    """Split a value on every comma, even inside quotes. Elements are not trimmed and empty ones are kept."""
    return split(value, ",", -1)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def trace_line(key: Column, value: Column) -> Column:
    """Format a record as ``key=K, value=V``, rendering a missing key or value as ``null``."""
    key_text, value_text = (
        coalesce(column.cast("string"), lit("null")) for column in (key, value)
    )
    return concat(lit("key="), key_text, lit(", value="), value_text)

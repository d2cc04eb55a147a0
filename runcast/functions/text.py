"""Expressions for strings and string arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    collate,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
)

LIST_SEPARATOR = "@"
NOT_MENTIONED = "Not_mentioned"

# Two or more letters or non-decimal numerals. The possessive quantifier avoids a stack overflow on long words.
WORD_PATTERN = r"[\p{L}\p{Nl}\p{No}]{2,}+"


def extract_words(text: Column | str) -> Column:
    """Extract words in order, preserving case and duplicates. Return null for null input."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_part(text: Column | str, delimiter: str, position: int) -> Column:
    """Split on a literal delimiter and return the part at 1-based ``position``, or an empty string if out of range."""
    return F.split_part(text, lit(delimiter), lit(position))


def lower_case(text: Column | str) -> Column:
    """Lowercase a string using Unicode rules. The collation makes the result independent of the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def as_category(values: Column | str) -> Column:
    """Join array elements in order into one categorical value, writing null elements as ``null``."""
    return array_join(values, LIST_SEPARATOR, "null")


def sorted_distinct(values: Column | str) -> Column:
    """Return the distinct elements of an array in code-point order."""
    return sort_array(array_distinct(values))

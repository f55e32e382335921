"""Typing of numeric text as firmware writes it (quoted or bare)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer is an optional minus sign followed by digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A number: optional minus, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def is_number_text(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def as_int(text: Column) -> Column:
    """Integer text as int; anything else, or out of range, is null."""
    return F.when(is_integer_text(text), text.try_cast("int"))


def as_long(text: Column) -> Column:
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def as_double(text: Column) -> Column:
    return F.when(is_number_text(text), text.try_cast("double"))


def as_int_array(texts: Column) -> Column:
    """Array of integer texts as array<int>; an element that is not an integer is null."""
    return F.transform(texts, lambda x: F.when(is_integer_text(x), x.try_cast("int")))

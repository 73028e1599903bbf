"""Strict parsing and validation of numbers and strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, col, forall, lit, when

_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark sorts above infinity. Return null for null input."""
    return F.abs(number) < float("inf")


def finite(name: str) -> Column:
    """Return the named column with NaN and infinite values replaced by null."""
    number = col(name)
    return when(is_finite(number), number).alias(name)


def is_finite_vector(vector: Column, size: int) -> Column:
    """Check that an array contains exactly ``size`` finite numbers. The result is never null."""
    return coalesce((F.size(vector) == size) & forall(vector, is_finite), lit(False))


def trim_ascii(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(string.whitespace))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent, returning null if it is invalid.

    A plain cast would also accept ``1d`` or ``0x1p3``.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_digits(text: Column, most: int) -> Column:
    """Parse an integer of 1 to ``most`` ASCII digits, returning null if it is invalid."""
    return when(text.rlike(rf"\A\d{{1,{most}}}\z"), text.try_cast("bigint"))

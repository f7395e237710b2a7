"""Numeric parsing that is stricter than a plain cast, and exact decimal amounts for money."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_AMOUNT_LIMIT = 1e15


def parse_bigint(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null on invalid input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_decimal(text: Column) -> Column:
    """Check whether the text is digits with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_double(text: Column) -> Column:
    """Parse a decimal number as a double; null for other input, such as ``1.204,50`` or ``NaN``."""
    return when(is_decimal(text), text.try_cast("double"))


def is_finite(amount: Column) -> Column:
    """Check whether the amount is finite: false for NaN and infinities, null for null input."""
    return F.abs(amount) < float("inf")


def to_cents(amount: Column) -> Column:
    """Round an amount to the nearest cent as a decimal; null and out-of-range amounts become 0."""
    return (
        when(F.abs(amount) < _AMOUNT_LIMIT, amount).otherwise(0.0).cast("decimal(18,2)")
    )

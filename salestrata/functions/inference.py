"""Type inference: find the narrowest type that fits every value in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, octet_length, when

from salestrata.functions.dates import parse_date
from salestrata.functions.numbers import is_decimal, parse_bigint

# In order of preference. The first three widen from int to bigint to double.
_TYPES = ("int", "bigint", "double", "boolean", "date", "string")


def _has_numeric_prefix(value: Column) -> Column:
    """Cheaply rule out most text before any regex runs: signs, "." and digits sort before ":"."""
    return value < ":"


def try_parse_integer(value: Column) -> Column:
    """Parse a string as a 64-bit integer, returning null on failure."""
    return when(_has_numeric_prefix(value), parse_bigint(value))


def type_rank(value: Column, parsed_integer: Column) -> Column:
    """Return the rank of the first type that fits the string, or null for null input.

    ``parsed_integer`` must be the result of ``try_parse_integer(value)``.
    """
    maybe_numeric = _has_numeric_prefix(value)
    maybe_boolean = octet_length(value) <= len("false")
    return (
        when(parsed_integer.between(-(2**31), 2**31 - 1), _TYPES.index("int"))
        .when(parsed_integer.isNotNull(), _TYPES.index("bigint"))
        .when(maybe_numeric & is_decimal(value), _TYPES.index("double"))
        .when(
            maybe_boolean & value.rlike(r"\A(?i:true|false)\z"), _TYPES.index("boolean")
        )
        .when(
            maybe_numeric & parse_date(value, "yyyy-MM-dd").isNotNull(),
            _TYPES.index("date"),
        )
        .when(value.isNotNull(), _TYPES.index("string"))
    )


def infer_type(rank: Column | str) -> Column:
    """Aggregate ranks into the first type that fits all values; 'string' if there are no values."""
    min_rank, max_rank = F.min(rank), F.max(rank)
    has_common_type = (max_rank <= _TYPES.index("double")) | (max_rank == min_rank)
    return when(has_common_type, get(lit(list(_TYPES)), max_rank)).otherwise("string")

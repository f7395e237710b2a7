"""Update customer activity incrementally, without rescanning all order lines.

Counts are additive, so added and removed lines can be applied as deltas. When the latest order date
changes, only lines dated between a window's old and new start enter or leave that window. Functions
that take order lines also accept the output of ``aggregate_daily_counts``.
"""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from salestrata.functions.dates import trailing_window_starts
from salestrata.operators.activity import (
    ACTIVITY_COUNTS,
    TOTAL_COUNT,
    order_line_weight,
)
from salestrata.operators.conform import order_date_between
from salestrata.schemas import CUSTOMER_GROUP_COLUMNS

# The only count that includes lines with a null order id. A group is retained while it is positive.
_ALL_LINES = "all_lines"
_SUM_COLUMNS = (*ACTIVITY_COUNTS, _ALL_LINES)


def _with_weights(lines: DataFrame) -> DataFrame:
    """Add weight columns for the number of lines each row represents, unless already present."""
    if _ALL_LINES in lines.columns:
        return lines
    return lines.withColumns({TOTAL_COUNT: order_line_weight(), _ALL_LINES: lit(1)})


def aggregate_daily_counts(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines for activity counts, with one row per customer group and order date."""
    grouped = _with_weights(lines).groupBy(*CUSTOMER_GROUP_COLUMNS, "order_date")
    return grouped.agg(*[F.sum(name).alias(name) for name in (TOTAL_COUNT, _ALL_LINES)])


def _date_literal(day: date | None) -> Column:
    return lit(day).cast("date")


def _window_start_columns(as_of: date | None) -> list[Column]:
    return list(trailing_window_starts(_date_literal(as_of)).values())


def _window_weights(as_of: date | None) -> list[Column]:
    order_date = col("order_date")
    weight = col(TOTAL_COUNT)
    return [
        when(order_date >= start, weight).otherwise(0)
        for start in _window_start_columns(as_of)
    ]


def _select_count_terms(lines: DataFrame, *terms: Column) -> DataFrame:
    aliased_terms = [
        term.alias(name) for term, name in zip(terms, _SUM_COLUMNS, strict=True)
    ]
    return _with_weights(lines).select(*CUSTOMER_GROUP_COLUMNS, *aliased_terms)


def _compute_signed_counts(
    lines: DataFrame, as_of: date | None, sign: int
) -> DataFrame:
    terms = [*_window_weights(as_of), col(TOTAL_COUNT), col(_ALL_LINES)]
    return _select_count_terms(lines, *[term * sign for term in terms])


def _compute_window_shift_deltas(
    lines: DataFrame, old_as_of: date, new_as_of: date
) -> DataFrame:
    """Compute the count deltas from moving the window end from ``old_as_of`` to ``new_as_of``."""
    boundary_filters = [
        order_date_between(lines, first, last)
        for first, last in zip(
            _window_start_columns(min(old_as_of, new_as_of)),
            _window_start_columns(max(old_as_of, new_as_of)),
            strict=True,
        )
    ]
    deltas = [
        new - old
        for new, old in zip(
            _window_weights(new_as_of), _window_weights(old_as_of), strict=True
        )
    ]
    return _select_count_terms(
        lines.filter(reduce(operator.or_, boundary_filters)), *deltas, lit(0), lit(0)
    )


def _sum_activity_counts(
    partial_counts: list[DataFrame], as_of: date | None
) -> DataFrame:
    grouped = reduce(DataFrame.unionByName, partial_counts).groupBy(
        *CUSTOMER_GROUP_COLUMNS
    )
    totals = grouped.agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
    return totals.filter(col(_ALL_LINES) > 0).withColumn("as_of", _date_literal(as_of))


def find_latest_order_date(
    lines: DataFrame, probably_from: date | None = None
) -> date | None:
    """Return the latest order date.

    Partitions before ``probably_from`` are scanned only if no line is dated on or after it.
    """
    if probably_from:
        is_recent = order_date_between(
            lines, _date_literal(probably_from), _date_literal(date.max)
        )
        if latest_date := find_latest_order_date(lines.filter(is_recent)):
            return latest_date
    return lines.select(F.max("order_date")).first()[0]


def initialize_activity(lines: DataFrame) -> DataFrame:
    """Compute counts per customer group, with ``all_lines`` and the window end date ``as_of``."""
    as_of = find_latest_order_date(lines)
    return _sum_activity_counts([_compute_signed_counts(lines, as_of, 1)], as_of)


def update_activity(
    activity: DataFrame, lines: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Apply added and removed lines to ``activity``; equivalent to ``initialize_activity(lines)``.

    ``lines`` must already reflect those changes. Only its most recent rows and those at the window
    boundaries are read.
    """
    stored_row = activity.select("as_of").first()
    old_as_of = stored_row.as_of if stored_row else None
    if old_as_of is None:
        return initialize_activity(lines)
    new_as_of = find_latest_order_date(lines, probably_from=old_as_of)
    partial_counts = [
        activity.drop("as_of"),
        _compute_signed_counts(added, old_as_of, 1),
        _compute_signed_counts(removed, old_as_of, -1),
    ]
    if new_as_of not in (old_as_of, None):
        partial_counts.append(_compute_window_shift_deltas(lines, old_as_of, new_as_of))
    return _sum_activity_counts(partial_counts, new_as_of)

"""Customer activity: order counts in trailing windows anchored on the latest order date in the data.

Finding the anchor date takes a single-column scan; the counts then take one aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    last_day,
    lit,
    sequence,
    struct,
    when,
)

from salestrata.functions.dates import trailing_window_starts
from salestrata.functions.names import first_name, last_name, token_count
from salestrata.schemas import CUSTOMER_GROUP_COLUMNS

TRAILING_COUNTS = ("qty_orders_last_1m", "qty_orders_last_6m", "qty_orders_last_12m")
TOTAL_COUNT = "total_quantity_of_orders"
ACTIVITY_COUNTS = (*TRAILING_COUNTS, TOTAL_COUNT)


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null customer ID, order ID and order date."""
    return lines.dropna(subset=["customer_id", "order_id", "order_date"])


def _window_start_columns(anchor: Column) -> list[Column]:
    """Return the start date of each trailing window, aliased to the name of its count column."""
    return [
        start.alias(f"qty_orders_last_{span}")
        for span, start in trailing_window_starts(anchor).items()
    ]


def _sum_if(condition: Column, weight: Column) -> Column:
    return F.sum(when(condition, weight).otherwise(0))


def order_line_weight() -> Column:
    """Return a line's contribution to a count: 1 if it has an order ID, otherwise 0."""
    return col("order_id").isNotNull().cast("long")


def _count_in_windows(
    df: DataFrame, key: Sequence[str], weight: Column, anchor_df: DataFrame
) -> DataFrame:
    window_starts = anchor_df.select(
        struct(*_window_start_columns(F.max("order_date")))
    ).scalar()
    trailing_counts = [
        _sum_if(col("order_date") >= col("starts")[name], weight).alias(name)
        for name in TRAILING_COUNTS
    ]
    grouped = df.withColumn("starts", window_starts).groupBy(*key)
    return grouped.agg(*trailing_counts, F.sum(weight).alias(TOTAL_COUNT))


def line_activity(
    lines: DataFrame,
    key: Sequence[str] = CUSTOMER_GROUP_COLUMNS,
    newest: DataFrame | None = None,
) -> DataFrame:
    """Count the lines with an order ID per key and window. Undated lines count in the total only.

    ``newest`` is an optional subset of the lines known to contain the latest order date. If given,
    only that subset is scanned for the anchor date.
    """
    return _count_in_windows(
        lines, key, order_line_weight(), lines if newest is None else newest
    )


def compute_order_activity(
    lines: DataFrame, key: Sequence[str] = CUSTOMER_GROUP_COLUMNS
) -> DataFrame:
    """Count the distinct orders per key and window.

    All windows end on the same day, so an order is in a window if and only if its latest line is.
    """
    orders = lines.groupBy(*key, "order_id").agg(
        F.max("order_date").alias("order_date")
    )
    return _count_in_windows(orders, key, order_line_weight(), lines)


def _get_latest_month_ends(lines: DataFrame, months: int) -> list[Row]:
    """Collect one row per month end (``as_of``) with the start dates of its trailing windows."""
    max_date_df = lines.select(F.max("order_date").alias("latest"))
    month_offsets = max_date_df.withColumn(
        "back", explode(sequence(lit(0), lit(months - 1)))
    )
    as_of = last_day(add_months("latest", -col("back")))
    return month_offsets.select(
        as_of.alias("as_of"), *_window_start_columns(as_of)
    ).collect()


def month_end_activity(lines: DataFrame, months: int = 12) -> DataFrame:
    """Return activity snapshots as of the latest month ends, for the customers seen by each date.

    All month ends are computed in one aggregation, so one row per customer group is shuffled.
    """
    if months < 1:
        raise ValueError("a backfill covers at least one month")
    day = col("counted_day")
    first_order_date = F.min("order_date")

    def build_snapshot(month: Row) -> Column:
        as_of = lit(month.as_of).cast("date")
        in_snapshot = day <= as_of
        return struct(
            when(first_order_date <= as_of, as_of).alias("as_of"),
            *[
                count_if(in_snapshot & (day >= month[name])).alias(name)
                for name in TRAILING_COUNTS
            ],
            count_if(in_snapshot).alias(TOTAL_COUNT),
        )

    return (
        lines.withColumn(
            "counted_day", when(col("order_id").isNotNull(), col("order_date"))
        )
        .groupBy(*CUSTOMER_GROUP_COLUMNS)
        .agg(
            array(*map(build_snapshot, _get_latest_month_ends(lines, months))).alias(
                "snapshots"
            )
        )
        .select(*CUSTOMER_GROUP_COLUMNS, inline("snapshots"))
        .filter(col("as_of").isNotNull())
        .select("as_of", *CUSTOMER_GROUP_COLUMNS, *ACTIVITY_COUNTS)
    )


def _name_parts() -> list[Column]:
    name = col("customer_name")
    return [
        first_name(name).alias("customer_first_name"),
        last_name(name).alias("customer_last_name"),
    ]


def build_gold_customer_rows(activity: DataFrame) -> DataFrame:
    """Project activity to the gold customer schema, keeping any duplicates the name split creates."""
    segment = col("segment").alias("customer_segment")
    return activity.select(
        "customer_id", *_name_parts(), segment, "country", *ACTIVITY_COUNTS
    )


def split_names(lines: DataFrame) -> DataFrame:
    """Return each distinct customer name with its first name, last name, token count and line count."""
    names = lines.groupBy("customer_name").agg(count("*").alias("line_count"))
    num_tokens = token_count(col("customer_name")).alias("token_count")
    return names.select("customer_name", *_name_parts(), num_tokens, "line_count")

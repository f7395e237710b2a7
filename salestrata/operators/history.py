"""Query the gold sales SCD Type 2 history: current state, point-in-time snapshots and changes.

A version is valid from ``start_date``, inclusive, until ``end_date``, exclusive. The history is
not assumed to be consistent: versions may overlap, be duplicated or have zero duration.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from salestrata.functions.dates import utc_day
from salestrata.operators.dedup import max_row_per_key, filter_non_null_keys
from salestrata.operators.timeline import Timeline
from salestrata.schemas import ORDER_VALUE_COLUMNS, SHIPPING_COLUMNS


def has_positive_duration() -> Column:
    """Return whether a version ends after it starts."""
    return col("end_date") > col("start_date")


def get_current_orders(history: DataFrame) -> DataFrame:
    """Return each order's current version, if any, choosing the latest start if there are several."""
    current = filter_non_null_keys(history, "order_id").filter("is_current")
    return max_row_per_key(current, ["order_id"], ["start_date", *ORDER_VALUE_COLUMNS])


def get_orders_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each order's version as of ``timestamp``. A ``valid_count`` above 1 indicates overlap."""
    as_of = lit(timestamp)
    valid_versions = history.filter(
        (col("start_date") <= as_of) & (col("end_date") > as_of)
    )
    latest = max_row_per_key(
        filter_non_null_keys(valid_versions, "order_id"),
        ["order_id"],
        ["start_date", "end_date", *ORDER_VALUE_COLUMNS],
        valid_count=count("*"),
    )
    return latest.select(
        "order_id", *ORDER_VALUE_COLUMNS, "start_date", "end_date", "valid_count"
    )


def change_log(history: DataFrame) -> DataFrame:
    """Return one row per shipping column that changed between consecutive versions of an order."""
    sort_cols = ["start_date", "end_date", *SHIPPING_COLUMNS]
    versions = filter_non_null_keys(history, "order_id").select("order_id", *sort_cols)
    version_pairs = Timeline.of(versions, ["order_id"]).per_key(
        versions, lambda df, timeline: timeline.with_previous(df.distinct(), sort_cols)
    )
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col("previous")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in SHIPPING_COLUMNS
    ]
    return (
        version_pairs.filter(col("previous").isNotNull())
        .select(
            "order_id",
            col("start_date").alias("changed_at"),
            inline(array(*comparisons)),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def compute_daily_churn(history: DataFrame) -> DataFrame:
    """Count new orders and opened, closed and valid versions for each UTC day with a change.

    The valid count is a running sum of starts minus ends, computed over one row per calendar day.
    """
    versions = filter_non_null_keys(history, "order_id")
    valid_delta = has_positive_duration().cast("int")

    def build_event(timestamp_col: str, **counts: Column) -> list[Column]:
        metric_names = ("opened_count", "new_order_count", "closed_count", "net")
        metrics = [counts.get(name, lit(0)).alias(name) for name in metric_names]
        return [utc_day(col(timestamp_col)).alias("run_day"), *metrics]

    start_event = build_event("start_date", opened_count=lit(1), net=valid_delta)
    end_event = build_event(
        "end_date", closed_count=(~col("is_current")).cast("int"), net=-valid_delta
    )
    version_events = versions.select(
        inline(array(struct(*start_event), struct(*end_event)))
    )
    new_orders = versions.groupBy("order_id").agg(
        F.min("start_date").alias("start_date")
    )
    events = version_events.unionByName(
        new_orders.select(build_event("start_date", new_order_count=lit(1)))
    )

    daily = events.groupBy("run_day").agg(
        *[F.sum(name).alias(name) for name in events.columns[1:]]
    )
    return (
        daily.withColumn("valid_count", F.sum("net").over(Window.orderBy("run_day")))
        .filter((col("opened_count") > 0) | (col("closed_count") > 0))
        .drop("net")
    )

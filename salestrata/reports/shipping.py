"""Shipping reports: lead times, ship mode changes and order backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from salestrata.operators.dedup import filter_non_null_keys
from salestrata.operators.history import get_current_orders
from salestrata.storage.workspace import materialize


def days_to_ship() -> Column:
    """Return the days from order to shipment, or null if a date is missing or the gap is negative."""
    days = datediff("ship_date", "order_date")
    return when(days >= 0, days)


def compute_ship_days_distribution(history: DataFrame) -> DataFrame:
    """Compute the distribution of days to ship for current orders, per ship mode and order month.

    Percentiles are exact and are computed from a histogram with one row per number of days.
    """
    dimensions = ["ship_mode", "order_month"]
    days, order_count = col("days"), col("count")
    measured_count = when(days.isNotNull(), order_count).otherwise(0)
    month = trunc("order_date", "month").alias("order_month")
    group_window = Window.partitionBy(*dimensions)
    histogram = (
        get_current_orders(history)
        .groupBy("ship_mode", month, days_to_ship().alias("days"))
        .count()
        .withColumn(
            "up_to_here", F.sum(measured_count).over(group_window.orderBy(days))
        )
        .withColumn("in_all", F.sum(measured_count).over(group_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to_here") * 100 >= col("in_all") * percent, days))

    return histogram.groupBy(*dimensions).agg(
        F.sum(order_count).alias("order_count"),
        F.sum(order_count - measured_count).alias("unmeasured_count"),
        try_divide(F.sum(days * order_count), F.sum(measured_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max(days).alias("max_days"),
    )


def compute_ship_mode_transitions(history: DataFrame) -> DataFrame:
    """Count orders by first and last recorded ship mode, and summarize their ship date changes."""
    version = struct("start_date", "end_date", "ship_date", "ship_mode")
    orders = filter_non_null_keys(history, "order_id").groupBy("order_id")
    transitions = orders.agg(
        F.min(version).alias("first"), F.max(version).alias("last")
    )
    slip_days = datediff("last.ship_date", "first.ship_date")
    return transitions.groupBy(
        col("first.ship_mode").alias("first_mode"),
        col("last.ship_mode").alias("last_mode"),
    ).agg(
        count("*").alias("order_count"),
        count_if(slip_days > 0).alias("postponed_count"),
        count_if(slip_days < 0).alias("advanced_count"),
        avg(slip_days).alias("mean_slip_days"),
    )


def compute_daily_backlog(history: DataFrame) -> DataFrame:
    """Count placed, shipped and waiting orders per ship mode for every day in the order date range.

    The backlog is a running total: each order contributes +1 on its order date and -1 on its ship
    date, regardless of how long it stays open.
    """

    def build_event(date_column: str, placed_count: int) -> Column:
        return struct(
            col(date_column).alias("calendar_day"),
            lit(placed_count).alias("placed_count"),
            lit(1 - placed_count).alias("shipped_count"),
        )

    def sum_by_day(df: DataFrame) -> DataFrame:
        sums = [F.sum(coalesce(name, lit(0))).alias(name) for name in df.columns[2:]]
        return df.groupBy("ship_mode", "calendar_day").agg(*sums)

    has_valid_dates = coalesce("ship_date", "order_date") >= col("order_date")
    events = inline(array(build_event("order_date", 1), build_event("ship_date", 0)))
    orders = get_current_orders(history).filter(has_valid_dates)
    daily_counts = materialize(sum_by_day(orders.select("ship_mode", events)))

    day = col("calendar_day")
    order_days = daily_counts.filter(col("placed_count") > 0)
    date_range = order_days.select(sequence(F.min(day), F.max(day))).scalar()
    date_spine = (
        daily_counts.select("ship_mode")
        .distinct()
        .withColumn("calendar_day", explode(date_range))
    )
    counts_in_range = daily_counts.filter(day <= order_days.select(F.max(day)).scalar())
    running_window = Window.partitionBy("ship_mode").orderBy(day)
    return sum_by_day(
        counts_in_range.unionByName(date_spine, allowMissingColumns=True)
    ).withColumn(
        "waiting_count",
        F.sum(col("placed_count") - col("shipped_count")).over(running_window),
    )

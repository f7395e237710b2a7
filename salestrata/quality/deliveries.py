"""Monitor order volumes and late-arriving orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    least,
    lit,
    percentile,
    sequence,
    trunc,
    unix_date,
    weekday,
    when,
)

from salestrata.functions.dates import utc_day
from salestrata.operators.dedup import min_row_per_key, filter_non_null_keys
from salestrata.storage.workspace import materialize


def _count_lines_per_day(lines_df: DataFrame, fill_weeks: int) -> DataFrame:
    """Count lines per day, zero-filling up to ``fill_weeks`` weeks of each gap between order dates.

    The fill is capped so that one mistyped year doesn't add centuries of empty days.
    """
    daily_counts_df = materialize(
        filter_non_null_keys(lines_df, "order_date").groupBy("order_date").count()
    )
    max_date = daily_counts_df.select(F.max("order_date")).scalar()
    date_ranges_df = daily_counts_df.withColumn(
        "until", least(date_add("order_date", 7 * fill_weeks), max_date)
    )
    date_spine_df = date_ranges_df.select(
        explode(sequence("order_date", "until")).alias("order_date")
    ).distinct()
    line_count = coalesce("count", lit(0)).alias("line_count")
    return date_spine_df.join(daily_counts_df, "order_date", "left").select(
        "order_date", line_count
    )


def detect_volume_anomalies(
    lines_df: DataFrame, lookback_weeks: int = 8, factor: float = 2.0
) -> DataFrame:
    """Compare each day's line count with the median for the same weekday in the preceding weeks.

    ``alert`` is 'low' or 'high' if they differ by more than a factor of ``factor``, as when a file is
    missing or loaded twice. It is null otherwise, and until half of the lookback weeks have passed.
    """
    line_count = col("line_count")
    baseline = col("usual_count")
    weekday_window = Window.partitionBy(weekday("order_date")).orderBy(
        unix_date("order_date")
    )
    lookback_window = weekday_window.rangeBetween(-7 * lookback_weeks, -1)
    has_enough_history = count("*").over(lookback_window) * 2 >= lookback_weeks
    alert = when(line_count * factor < baseline, "low").when(
        line_count > baseline * factor, "high"
    )
    return (
        _count_lines_per_day(lines_df, lookback_weeks)
        .withColumn(
            "usual_count",
            when(has_enough_history, percentile(line_count, 0.5).over(lookback_window)),
        )
        .withColumn("alert", alert)
    )


def compute_arrival_lags(history_df: DataFrame, allowed_lag_days: int = 1) -> DataFrame:
    """Compute the arrival lag into gold sales, in days, and the late order count by order month.

    The maximum lag is the lookback an incremental load needs. Lag is measured on each order's first
    version, and the order is excluded if that version has a null order date.
    """
    sort_columns = ["start_date", "order_date"]
    first_versions_df = min_row_per_key(
        filter_non_null_keys(history_df, "order_id"), ["order_id"], sort_columns
    )
    lag_days = datediff(utc_day(col("start_date")), "order_date")
    month = trunc("order_date", "month").alias("order_month")
    by_month = filter_non_null_keys(first_versions_df, "order_date").groupBy(month)
    return by_month.agg(
        count("*").alias("order_count"),
        count_if(lag_days > allowed_lag_days).alias("late_count"),
        avg(lag_days).alias("mean_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
    )

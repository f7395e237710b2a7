"""Revenue and order value reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, trunc

from salestrata.functions.dates import month_index
from salestrata.functions.numbers import is_finite, to_cents
from salestrata.operators.dedup import filter_non_null_keys
from salestrata.operators.history import get_current_orders

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_revenue_by_city(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Compute exact monthly revenue by each order's current city, with the prior-year value.

    Lines are pre-aggregated per order and month so that large orders do not skew the join.
    """
    month = trunc("order_date", "month").alias("order_month")
    order_totals = lines.groupBy("order_id", month).agg(
        count("*").alias("lines"), F.sum(to_cents(col("sales_amount"))).alias("amount")
    )
    order_cities = get_current_orders(history).select("order_id", "city")
    city_window = Window.partitionBy("city").orderBy(month_index(col("order_month")))
    return (
        order_totals.filter(col("order_month").isNotNull())
        .join(order_cities, "order_id", "left")
        .groupBy("city", "order_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("amount").cast("decimal(28,2)").alias("revenue"),
        )
        .withColumn(
            "revenue_year_before",
            F.max("revenue").over(city_window.rangeBetween(-12, -12)),
        )
    )


def estimate_order_value_quantiles(
    lines: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Return the order count and approximate order value percentiles per segment and country."""
    dimensions = ["segment", "country"]
    valid_lines = filter_non_null_keys(lines, "order_id").filter(
        is_finite(col("sales_amount"))
    )
    orders = valid_lines.groupBy(*dimensions, "order_id").agg(
        F.sum("sales_amount").alias("value")
    )
    estimates = percentile_approx(
        "value", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return orders.groupBy(*dimensions).agg(
        count("*").alias("order_count"),
        *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )

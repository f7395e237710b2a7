"""Forecast daily orders per segment four weeks ahead: level * weekday factor * seasonal factor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from salestrata.storage.workspace import materialize

HORIZON_DAYS = 28

_LEVEL_DAYS = 28
_YEAR_DAYS = 52 * 7

# Pseudo-counts added to the numerator and denominator to shrink low-volume factors towards 1.
_WEEKDAY_SHRINKAGE = 2
_SEASONAL_SHRINKAGE = 200


def _forecast_expr() -> Column:
    """Build the aggregate expression that forecasts a segment's orders ``ahead`` days past the origin.

    ``offset`` is the number of days from the forecast origin, the last day of training data. All
    windows span whole weeks, so weekday effects don't bias the level or the seasonal factor.
    """
    offset = col("offset")
    days_ahead = col("ahead")

    def sum_orders(
        days: int, end_offset: Column | int = 0, condition: Column = lit(True)
    ) -> Column:
        in_window = (offset <= end_offset) & (offset > end_offset - days) & condition
        return F.sum(when(in_window, col("orders")).otherwise(0))

    history_days = 1 - F.min(offset)
    level = sum_orders(_LEVEL_DAYS) / least(history_days, lit(_LEVEL_DAYS))

    lookback_days = least(history_days, lit(_YEAR_DAYS))
    weekday_count = ceil((lookback_days - pmod(-days_ahead, lit(7))) / 7)
    weekday_orders = sum_orders(_YEAR_DAYS, condition=(days_ahead - offset) % 7 == 0)
    expected_orders = sum_orders(_YEAR_DAYS) * weekday_count / lookback_days
    weekday = (weekday_orders + _WEEKDAY_SHRINKAGE) / (
        expected_orders + _WEEKDAY_SHRINKAGE
    )

    level_last_year = sum_orders(_LEVEL_DAYS, -_YEAR_DAYS)
    target_last_year = sum_orders(
        _LEVEL_DAYS, days_ahead - _YEAR_DAYS + _LEVEL_DAYS // 2
    )
    seasonal = (target_last_year + _SEASONAL_SHRINKAGE) / (
        level_last_year + _SEASONAL_SHRINKAGE
    )
    return (
        level
        * weekday
        * when(history_days >= _YEAR_DAYS + _LEVEL_DAYS, seasonal).otherwise(1.0)
    )


def forecast_latest_weeks(lines: DataFrame) -> DataFrame:
    """Backtest on the latest four weeks, returning forecast and actual orders per segment and day."""
    orders = lines.select("segment", "order_date", "order_id").dropna().distinct()
    daily = materialize(
        orders.groupBy("segment", "order_date").agg(count("*").alias("orders"))
    )
    origin = daily.select(date_sub(F.max("order_date"), HORIZON_DAYS)).scalar()
    daily = daily.withColumn("origin", origin)
    daily = daily.withColumn("offset", datediff("order_date", "origin"))

    forecasts = (
        daily.filter(col("offset") <= 0)
        .withColumn("ahead", explode(sequence(lit(1), lit(HORIZON_DAYS))))
        .groupBy("segment", "origin", "ahead")
        .agg(_forecast_expr().alias("forecast_orders"))
    )
    actuals = daily.select("segment", col("offset").alias("ahead"), "orders")
    return forecasts.join(actuals, ["segment", "ahead"], "left").select(
        "segment",
        date_add("origin", "ahead").alias("forecast_day"),
        coalesce("orders", lit(0)).alias("actual_orders"),
        "forecast_orders",
    )

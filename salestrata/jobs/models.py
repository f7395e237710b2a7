"""Jobs that train models on historical data and apply them to the most recent data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salestrata.models.activity_groups import cluster_customers
from salestrata.models.forecast import forecast_latest_weeks
from salestrata.models.reorder import score_reorders
from salestrata.models.ship_days import predict_ship_days
from salestrata.sources.inputs import InputReader

_LAST_QUARTER_START = date(2019, 6, 1)


def customer_reorder_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers reorder within six months, testing on the latest six months."""
    return score_reorders(InputReader(spark, data_dir).lines())


def ship_days_model(
    spark: SparkSession, data_dir: str, *, test_from: date = _LAST_QUARTER_START
) -> DataFrame:
    """Predict days to ship from ship mode, city and weekday, testing on the latest orders."""
    return predict_ship_days(InputReader(spark, data_dir).history(), test_from)


def customer_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four groups by their activity counts."""
    return cluster_customers(InputReader(spark, data_dir).lines())


def daily_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per segment four weeks ahead, backtesting on the latest four weeks."""
    return forecast_latest_weeks(InputReader(spark, data_dir).lines())

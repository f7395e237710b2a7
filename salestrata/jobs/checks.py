"""Data quality checks and profiling jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from salestrata.quality.compare import diff_exports, reconcile_layers
from salestrata.quality.deliveries import compute_arrival_lags, detect_volume_anomalies
from salestrata.quality.lines import find_conflicting_rows, count_failures_by_file
from salestrata.quality.profile import (
    find_heavy_hitters,
    find_spelling_variants,
    profile_text_columns,
)
from salestrata.schemas import LANDING_SCHEMA
from salestrata.sources.inputs import InputReader


def extract_daily_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export with the previous one to detect truncated or corrupt exports."""
    return diff_exports(InputReader(spark, data_dir).extracts())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver with gold sales by order month: missing, extra or duplicate orders."""
    inputs = InputReader(spark, data_dir)
    return reconcile_layers(inputs.lines(), inputs.history())


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines with missing ids, invalid dates or a duplicate row id per source file."""
    return count_failures_by_file(InputReader(spark, data_dir).bronze())


def silver_row_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row ids that were redelivered with different values, and the columns that differ."""
    return find_conflicting_rows(InputReader(spark, data_dir).bronze())


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or padding variants of labels, which split customers and add spurious versions."""
    columns = ["ship_mode", "segment", "country", "city", "category"]
    return find_spelling_variants(InputReader(spark, data_dir).bronze(), columns)


def daily_volume_alerts(
    spark: SparkSession, data_dir: str, *, factor: float = 2.0
) -> DataFrame:
    """Flag order dates whose line count is unusually low or high for that day of the week."""
    return detect_volume_anomalies(InputReader(spark, data_dir).lines(), factor=factor)


def order_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gold sales arrival lag and the number of late-arriving orders by order month."""
    return compute_arrival_lags(InputReader(spark, data_dir).history())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze string columns: nulls, padding, lengths and approximate distinct counts."""
    columns = [field.name for field in LANDING_SCHEMA if field.dataType == StringType()]
    return profile_text_columns(InputReader(spark, data_dir).bronze(), columns)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find customers, cities and products with at least a given share of all lines (default 1%)."""
    columns = ["customer_id", "city", "product_id"]
    return find_heavy_hitters(InputReader(spark, data_dir).bronze(), columns, share)

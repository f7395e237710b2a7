"""Streaming jobs that replay stored inputs in batches, restarting the query between batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from salestrata.functions.dates import parse_date
from salestrata.jobs.defaults import ORDER_VERSIONING
from salestrata.operators.activity import ACTIVITY_COUNTS
from salestrata.plans.gold_sales import read_history
from salestrata.schemas import COUNTED_COLUMNS, CUSTOMER_GROUP_COLUMNS, VERSION_COLUMNS
from salestrata.sources.inputs import InputReader
from salestrata.storage.table import Table
from salestrata.storage.workspace import new_work_folder
from salestrata.streaming.bronze import append_to_bronze, read_streamed_bronze
from salestrata.streaming.gold import (
    EXPORTED_ORDER_COLUMNS,
    keep_customer_activity,
    keep_sales_history,
)
from salestrata.streaming.replay import replay_files, replay_rows
from salestrata.streaming.updates import (
    CURRENT_ORDER_COLUMNS,
    MONITORED_COLUMNS,
    keep_change_table,
    keep_current_orders,
    keep_hourly_counts,
)

_WriterFactory = Callable[[DataFrame, str], DataStreamWriter]


def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each landing CSV file to bronze exactly once, in arrival order."""
    bronze_path = new_work_folder(spark, "streamed_bronze")
    replay_files(
        InputReader(spark, data_dir).archive(),
        lambda stream: append_to_bronze(stream, bronze_path),
    )
    return read_streamed_bronze(spark, bronze_path)


def _replay_to_table(
    keep: _WriterFactory, rows: DataFrame, position: Column, name: str
) -> DataFrame:
    """Replay all rows through the stream writer built by ``keep`` and read the sink table."""
    location = new_work_folder(rows.sparkSession, name)
    replay_rows(rows, position, lambda stream: keep(stream, location))
    return Table(rows.sparkSession, location).read()


def stream_updates_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each line update to a typed change table exactly once across retries and restarts."""
    updates = InputReader(spark, data_dir).updates()
    return _replay_to_table(
        keep_change_table, updates, unix_seconds("delivered_at"), "line_changes"
    )


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each order's latest shipping attributes; late updates never overwrite newer ones."""
    updates = (
        InputReader(spark, data_dir)
        .updates()
        .select(*CURRENT_ORDER_COLUMNS, "delivered_at")
    )
    orders = _replay_to_table(
        keep_current_orders, updates, unix_seconds("delivered_at"), "orders"
    )
    return orders.select(*CURRENT_ORDER_COLUMNS)


def stream_hourly_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate update counts and delivery lag by event-time hour and ship mode."""
    updates = InputReader(spark, data_dir).updates().select(*MONITORED_COLUMNS)
    counts = _replay_to_table(
        keep_hourly_counts, updates, unix_seconds("delivered_at"), "hourly_counts"
    )
    return counts.drop("change_day")


def stream_gold_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily export into gold sales on arrival, without creating duplicate versions."""
    location = new_work_folder(spark, "streamed_gold_sales")
    replay_rows(
        InputReader(spark, data_dir).extracts().select(*EXPORTED_ORDER_COLUMNS),
        unix_date("extract_date"),
        lambda stream: keep_sales_history(stream, location, ORDER_VERSIONING),
        together=True,
    )
    return read_history(Table(spark, location)).select(*VERSION_COLUMNS)


def stream_gold_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customer activity as order lines stream in and the latest order date advances."""
    lines = InputReader(spark, data_dir).bronze().select(*COUNTED_COLUMNS)
    order_day = unix_date(parse_date(col("order_date")))
    activity = _replay_to_table(
        keep_customer_activity, lines, order_day, "streamed_activity"
    )
    return activity.select(*CUSTOMER_GROUP_COLUMNS, *ACTIVITY_COUNTS)

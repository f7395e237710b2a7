"""Streaming writers for order line updates, which may arrive late or be duplicated."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from salestrata.functions.dates import SECONDS_PER_DAY, utc_day, utc_hour
from salestrata.operators.conform import MONTHLY_PARTITIONING, with_parsed_dates
from salestrata.plans.upsert import find_affected_partitions, upsert_latest
from salestrata.schemas import UPDATE_SORT_COLUMNS, ORDER_VALUE_COLUMNS
from salestrata.storage.edition import Partition
from salestrata.storage.table import Table
from salestrata.streaming.batches import foreach_batch_with_table

CURRENT_ORDER_COLUMNS = ("order_id", *ORDER_VALUE_COLUMNS, *UPDATE_SORT_COLUMNS)
MONITORED_COLUMNS = ("update_id", "changed_at", "delivered_at", "ship_mode")

_CHANGE_DAY_PARTITIONING = ("change_day",)
_MICROS_PER_SECOND = 1_000_000


def _with_change_date(updates: DataFrame) -> DataFrame:
    return updates.withColumn("change_day", utc_day(col("changed_at")))


def _append_new_messages(batch: DataFrame, table: Table) -> list[Partition]:
    """Append messages not already in the table and return the partitions the batch affects.

    Duplicates share the same ``change_day``, so only those partitions need to be scanned.
    """
    partitions = find_affected_partitions(table, batch)
    existing_ids_df = table.read_as(batch.select("update_id").schema, partitions)
    table.append(
        batch.dropDuplicates(["update_id"]).join(
            existing_ids_df, "update_id", "left_anti"
        )
    )
    return partitions


def keep_change_table(updates: DataFrame, location: str) -> DataStreamWriter:
    """Store deduplicated messages with parsed dates, partitioned by UTC change date."""
    messages_df = _with_change_date(with_parsed_dates(updates))
    return foreach_batch_with_table(
        messages_df, location, _CHANGE_DAY_PARTITIONING, _append_new_messages
    )


def keep_current_orders(updates: DataFrame, location: str) -> DataStreamWriter:
    """Upsert each order's latest update, partitioned by order month; old months are rarely rewritten."""
    orders_df = with_parsed_dates(updates).select(*CURRENT_ORDER_COLUMNS)
    return foreach_batch_with_table(
        orders_df,
        location,
        MONTHLY_PARTITIONING,
        partial(upsert_latest, key="order_id"),
    )


def aggregate_hourly_counts(messages_df: DataFrame) -> DataFrame:
    """Compute update count, late count (over a day) and max delay per UTC change hour and ship mode."""
    delay_micros = unix_micros("delivered_at") - unix_micros("changed_at")
    return messages_df.groupBy(
        utc_hour(col("changed_at")).alias("window_start"), "ship_mode"
    ).agg(
        count("*").alias("update_count"),
        count_if(delay_micros > SECONDS_PER_DAY * _MICROS_PER_SECOND).alias(
            "late_count"
        ),
        unix_seconds(timestamp_micros(F.max(delay_micros))).alias("max_delay_seconds"),
    )


def keep_hourly_counts(updates: DataFrame, location: str) -> DataStreamWriter:
    """Maintain ``aggregate_hourly_counts`` over the deduplicated messages, partitioned by day.

    A companion table holds a narrow log of the messages. Affected partitions are recomputed from
    it, so a batch that fails between the two table writes can safely be retried.
    """

    def recompute_counts(batch: DataFrame, table: Table) -> None:
        messages_table = table.companion("messages", _CHANGE_DAY_PARTITIONING)
        partitions = _append_new_messages(batch, messages_table)
        counts_df = aggregate_hourly_counts(
            messages_table.read_as(batch.schema, partitions)
        )
        counts_df = counts_df.withColumn("change_day", utc_day(col("window_start")))
        table.replace_partitions(counts_df, partitions)

    monitored_df = _with_change_date(updates.select(*MONITORED_COLUMNS))
    return foreach_batch_with_table(
        monitored_df, location, _CHANGE_DAY_PARTITIONING, recompute_counts
    )

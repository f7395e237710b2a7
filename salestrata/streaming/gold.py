"""Streaming writers that incrementally maintain the gold tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from salestrata.operators.conform import (
    MONTHLY_PARTITIONING,
    with_partition_columns,
    with_parsed_dates,
)
from salestrata.operators.dedup import orders_from_lines
from salestrata.operators.merge import Versioning
from salestrata.operators.running_activity import aggregate_daily_counts
from salestrata.plans.daily import format_run_label
from salestrata.plans.gold_customer import refresh_activity
from salestrata.plans.gold_sales import merge_orders
from salestrata.plans.upsert import get_changed_keys
from salestrata.schemas import COUNTED_COLUMNS, ORDER_VALUE_COLUMNS
from salestrata.sources.exports import list_extract_dates, get_run_timestamp
from salestrata.storage.table import Table
from salestrata.storage.workspace import materialize_with_stats
from salestrata.streaming.batches import foreach_batch_with_table

EXPORTED_ORDER_COLUMNS = ("extract_date", "order_id", *ORDER_VALUE_COLUMNS)


class LateExportError(RuntimeError):
    """Raised when new rows arrive for an export after a later export has been merged."""


def _merge_delivery(
    lines_df: DataFrame,
    extract_date: date,
    location: str,
    partition_by: tuple[str, ...],
    versioning: Versioning,
) -> None:
    """Merge all rows received for an export into the history as it was before ``extract_date``.

    Rows are marked as processed only after the merge, so an interrupted delivery is retried.
    """
    spark = lines_df.sparkSession
    run_at = get_run_timestamp(extract_date)
    exports_table = Table(spark, f"{location}_exports", ["extract_date"])
    processed_df = exports_table.read_as(lines_df.schema, [(extract_date,)])
    new_lines = materialize_with_stats(lines_df.distinct().subtract(processed_df))
    if not new_lines.row_count:
        return
    label_prefix = f"{format_run_label(run_at)} delivery"
    table = Table(
        spark,
        location,
        partition_by,
        label=f"{label_prefix} {exports_table.latest_number:010d}",
    )
    if table.is_up_to_date and table.current.label != table.label:
        raise LateExportError(
            f"{new_lines.row_count} rows of {extract_date} came after {table.current.label}"
        )
    if not table.is_up_to_date:
        all_lines_df = processed_df.unionByName(new_lines.rows)
        table.build_on(table.edition_before(label_prefix))
        changed_keys = get_changed_keys(all_lines_df, "order_id")
        source_df = orders_from_lines(all_lines_df)
        merge_orders(changed_keys, source_df, new_lines.rows, table, run_at, versioning)
    exports_table.append(new_lines.rows)


def keep_sales_history(
    extracts: DataFrame,
    location: str,
    versioning: Versioning = Versioning(),
    partition_by: tuple[str, ...] = MONTHLY_PARTITIONING,
) -> DataStreamWriter:
    """Merge each daily export into gold sales without expiring orders missing from the export.

    An export may span micro-batches, and a micro-batch may contain several exports. Processed rows
    are tracked in a companion table so that redelivered rows are skipped. New rows for an export
    older than the last merged one fail the stream; the history must then be backfilled.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        for extract_date in list_extract_dates(batch_df):
            lines_df = with_parsed_dates(
                batch_df.filter(col("extract_date") == extract_date)
            )
            _merge_delivery(lines_df, extract_date, location, partition_by, versioning)

    return extracts.select(*EXPORTED_ORDER_COLUMNS).writeStream.foreachBatch(
        merge_batch
    )


def keep_customer_activity(bronze: DataFrame, location: str) -> DataStreamWriter:
    """Refresh customer activity after each micro-batch of order lines.

    Each batch's daily counts are appended idempotently to a companion table. Later batches use it
    to find the lines that fall out of a rolling window as the latest order date advances.
    """

    def update_activity(batch_df: DataFrame, daily_counts_table: Table) -> None:
        daily_counts_table.append(
            with_partition_columns(
                aggregate_daily_counts(batch_df), MONTHLY_PARTITIONING
            )
        )
        refresh_activity(daily_counts_table, location)

    lines_df = with_parsed_dates(bronze.select(*COUNTED_COLUMNS))
    return foreach_batch_with_table(
        lines_df, f"{location}_days", MONTHLY_PARTITIONING, update_activity
    )

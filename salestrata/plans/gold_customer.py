"""Publish customer activity by full refresh or incrementally from changed silver partitions."""

from datetime import datetime

from pyspark.sql import DataFrame

from salestrata.operators.activity import build_gold_customer_rows, line_activity
from salestrata.operators.conform import with_audit_columns
from salestrata.operators.running_activity import update_activity, initialize_activity
from salestrata.storage.edition import Edition
from salestrata.storage.table import Table


def _publish_gold_customer(
    activity_df: DataFrame, table: Table, run_at: datetime
) -> Edition:
    return table.publish(
        with_audit_columns(
            build_gold_customer_rows(activity_df), table.location, run_at
        )
    )


def refresh_gold_customer(
    lines_df: DataFrame,
    table: Table,
    run_at: datetime,
    latest_partition_df: DataFrame | None = None,
) -> Edition:
    """Overwrite gold customer with the ``line_activity`` of the typed order lines."""
    return _publish_gold_customer(
        line_activity(lines_df, newest=latest_partition_df), table, run_at
    )


def update_gold_customer(silver: Table, table: Table, run_at: datetime) -> Edition:
    """Update gold customer from stored running counts after an upsert. Matches a full refresh."""
    return _publish_gold_customer(
        refresh_activity(silver, f"{table.location}_running").read(), table, run_at
    )


def refresh_activity(silver: Table, location: str) -> Table:
    """Sync the activity table at ``location`` with silver, creating it if needed.

    The table is labelled with the silver edition it reflects. It is updated from the partitions
    changed since then and the days that have entered or left a window, so counts can also decrease
    for customers with no updates. Refreshes are idempotent and safe to skip.
    """
    table = Table(silver.spark, location, label=f"{silver.current.number:010d}")
    if table.is_up_to_date:
        return table
    changes = table.current and silver.changes_since(
        silver.edition(int(table.current.label))
    )
    if changes is None:
        table.publish(initialize_activity(silver.read()))
    else:
        table.publish(update_activity(table.read(), silver.read(), *changes))
    return table

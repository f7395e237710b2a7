"""Jobs that query, audit, repair and rebuild the SCD Type 2 order history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from salestrata.jobs.defaults import OPEN_END, ORDER_VERSIONING, get_shared_table
from salestrata.operators.conform import with_parsed_dates
from salestrata.operators.history import (
    change_log,
    compute_daily_churn,
    get_orders_as_of,
)
from salestrata.operators.point_in_time import with_version_at_shipping
from salestrata.operators.repair import compact_history
from salestrata.operators.versions import versions_from_updates, versions_from_snapshots
from salestrata.plans.gold_sales import publish_repaired_history
from salestrata.quality.history import audit_history
from salestrata.sources.inputs import InputReader

_DEFAULT_AS_OF = datetime(2019, 3, 1, 7, tzinfo=UTC)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    table = get_shared_table(rows.sparkSession, name)
    table.publish(rows)
    return table.read()


def history_as_of(
    spark: SparkSession, data_dir: str, *, instant: datetime = _DEFAULT_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the orders in gold sales as of ``instant``."""
    return get_orders_as_of(InputReader(spark, data_dir).history(), instant)


def history_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each order's shipping attribute changes with their timestamps and old and new values."""
    return change_log(InputReader(spark, data_dir).history())


def history_daily_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions opened and closed each day, and those active at the end of the day."""
    return compute_daily_churn(InputReader(spark, data_dir).history())


def lines_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line to the order version that was valid at noon on its ship date."""
    inputs = InputReader(spark, data_dir)
    lines = inputs.lines().select("row_id", "order_id", "ship_date")
    return with_version_at_shipping(lines, inputs.history())


def history_integrity_audit(
    spark: SparkSession, data_dir: str, *, open_end: datetime = OPEN_END
) -> DataFrame:
    """Check for missing or multiple open versions, gaps, overlaps, empty intervals, duplicates."""
    return audit_history(InputReader(spark, data_dir).history(), open_end)


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive unchanged versions and publish the compacted history."""
    return _stored(
        compact_history(InputReader(spark, data_dir).history()), "compacted_history"
    )


def history_interval_repair(
    spark: SparkSession, data_dir: str, *, open_end: datetime = OPEN_END
) -> DataFrame:
    """Publish the history without overlaps or duplicate open versions; quarantine removed rows."""
    repaired_table = get_shared_table(spark, "repaired_history")
    publish_repaired_history(
        InputReader(spark, data_dir).history(), repaired_table, open_end
    )
    return repaired_table.read()


def history_backfill_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history from archived exports, tracking deleted and reinstated orders."""
    extracts = with_parsed_dates(InputReader(spark, data_dir).extracts())
    return _stored(
        versions_from_snapshots(extracts, ORDER_VERSIONING), "backfilled_history"
    )


def history_from_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build versions by event time from updates that may be late, out of order or duplicated."""
    updates = with_parsed_dates(InputReader(spark, data_dir).updates())
    return _stored(
        versions_from_updates(updates, ORDER_VERSIONING), "history_by_edit_time"
    )

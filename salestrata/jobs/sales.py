"""Jobs that run, preview and validate SCD Type 2 merges of orders into gold sales."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salestrata.jobs.defaults import (
    OPEN_END,
    ORDER_VERSIONING,
    NEXT_WEEK_RUN_AT,
    RUN_AT,
    new_table,
    get_shared_table,
)
from salestrata.operators.conform import (
    DAILY_PARTITIONING,
    MONTHLY_PARTITIONING,
    with_parsed_dates,
)
from salestrata.operators.dedup import orders_from_lines, orders_with_variant_counts
from salestrata.operators.merge import (
    OnMissing,
    Versioning,
    classify_changes,
    compute_fingerprints,
)
from salestrata.plans.gold_sales import (
    import_history,
    merge_gold_sales,
    read_history,
    upsert_gold_sales,
)
from salestrata.quality.compare import count_row_occurrences
from salestrata.quality.history import find_merge_violations
from salestrata.schemas import ORDER_VALUE_COLUMNS, VERSION_COLUMNS
from salestrata.sources.inputs import InputReader
from salestrata.storage.table import Table

log = logging.getLogger(__name__)


def silver_to_gold_sales(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Merge today's orders into the existing history and republish it partitioned by order date."""
    inputs = InputReader(spark, data_dir)
    existing = get_shared_table(spark, "gold_sales")
    import_history(inputs.history(), existing)
    gold = Table(spark, existing.location, DAILY_PARTITIONING)
    merge_gold_sales(inputs.lines(), gold, run_at, ORDER_VERSIONING)
    return read_history(gold)


def gold_sales_first_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    open_end: datetime = OPEN_END,
) -> DataFrame:
    """Run the initial load of gold sales, creating one open version per order."""
    gold = new_table(spark, "first_gold_sales")
    merge_gold_sales(
        InputReader(spark, data_dir).lines(),
        gold,
        run_at,
        Versioning(open_end=open_end),
    )
    return read_history(gold)


def _merge_history(
    inputs: InputReader, run_at: datetime, versioning: Versioning, on_missing: OnMissing
) -> DataFrame:
    target = new_table(inputs.spark, "merged_history")
    merge_gold_sales(
        inputs.lines(), target, run_at, versioning, on_missing, inputs.history()
    )
    return target.read().select(*VERSION_COLUMNS)


def gold_sales_keep_missing(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Merge a possibly incomplete export, keeping orders open if missing from the source."""
    return _merge_history(
        InputReader(spark, data_dir), run_at, ORDER_VERSIONING, OnMissing.KEEP
    )


def gold_sales_expire_missing(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Merge orders, expiring those missing from the source so the history records deletions."""
    return _merge_history(
        InputReader(spark, data_dir), run_at, ORDER_VERSIONING, OnMissing.EXPIRE
    )


def gold_sales_track_order_date(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    tracked: tuple[str, ...] = ORDER_VALUE_COLUMNS,
) -> DataFrame:
    """Merge with custom tracked columns so an order date correction also creates a version."""
    versioning = replace(ORDER_VERSIONING, tracked=tracked)
    return _merge_history(
        InputReader(spark, data_dir), run_at, versioning, OnMissing.DROP
    )


def gold_sales_upsert_updates(
    spark: SparkSession, data_dir: str, *, run_at: datetime = NEXT_WEEK_RUN_AT
) -> DataFrame:
    """Upsert only the orders changed since the last run, instead of comparing a full export."""
    inputs = InputReader(spark, data_dir)
    gold = new_table(spark, "updated_gold_sales", MONTHLY_PARTITIONING)
    import_history(inputs.history(), gold)
    upsert_gold_sales(
        with_parsed_dates(inputs.updates()), gold, run_at, ORDER_VERSIONING
    )
    return gold.read().select(*VERSION_COLUMNS)


def gold_sales_publish_rollback(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Publish a merge as a new table snapshot, roll it back, and return the rows it changed."""
    inputs = InputReader(spark, data_dir)
    gold = new_table(spark, "gold_sales_editions")
    before = import_history(inputs.history(), gold)
    after = merge_gold_sales(inputs.lines(), gold, run_at, ORDER_VERSIONING)
    gold.restore(before.number)
    snapshots = {
        "copies_before": gold.read(before),
        "copies_after": gold.read(after),
        "copies_restored": Table(spark, gold.location).read(),
    }
    counts = count_row_occurrences(
        {name: df.select(*VERSION_COLUMNS) for name, df in snapshots.items()}
    )
    return counts.filter(col("copies_before") != col("copies_after"))


def order_source_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines to one row per order, as the merge does, and report conflicting lines."""
    return orders_with_variant_counts(InputReader(spark, data_dir).lines())


def order_change_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plain and null-safe hashes of shipping attributes for the merge source and target."""
    inputs = InputReader(spark, data_dir)
    return compute_fingerprints(orders_from_lines(inputs.lines()), inputs.history())


def order_change_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge, classifying each order as new, unchanged, changed or missing."""
    inputs = InputReader(spark, data_dir)
    return classify_changes(orders_from_lines(inputs.lines()), inputs.history())


def merge_input_validation(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Publish the rows that violate merge preconditions and log their counts by side and reason."""
    inputs = InputReader(spark, data_dir)
    rejects = get_shared_table(spark, "unfit_for_merge")
    rejects.publish(find_merge_violations(inputs.lines(), inputs.history(), run_at))
    for side, reason, count in sorted(
        rejects.read().groupBy("side", "reason").count().collect()
    ):
        log.info("%d %s rows are unfit: %s", count, side, reason)
    return rejects.read()

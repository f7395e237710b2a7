"""Deterministic deduplication: results don't depend on input row order.

Rows are selected by aggregation, so each key is partially aggregated before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, row_number, struct

from salestrata.operators.skew import find_hot_keys
from salestrata.schemas import UPDATE_SORT_COLUMNS, LANDING_COLUMNS, ORDER_VALUE_COLUMNS


def filter_non_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a non-null key."""
    return df.filter(col(key).isNotNull())


def filter_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a null key, which can never match in a join."""
    return df.filter(col(key).isNull())


def _select_row_per_key(
    agg_func: Callable[[str], Column],
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    packed = df.withColumn("_chosen", struct(*columns))
    aggregated = packed.groupBy(*key).agg(
        agg_func("_chosen").alias("_chosen"), *agg_exprs
    )
    return aggregated.select(*key, "_chosen.*", *extra_aggs)


def min_row_per_key(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` from each key's first row when sorted by them, plus any extra aggregates."""
    return _select_row_per_key(F.min, df, key, columns, extra_aggs)


def max_row_per_key(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` from each key's last row when sorted by them, plus any extra aggregates."""
    return _select_row_per_key(F.max, df, key, columns, extra_aggs)


def get_latest_updates(updates: DataFrame, key: str) -> DataFrame:
    """Return the full record of the latest edit for each key, regardless of arrival order."""
    value_cols = [
        name for name in updates.columns if name not in (key, *UPDATE_SORT_COLUMNS)
    ]
    latest = max_row_per_key(
        filter_non_null_keys(updates, key), [key], [*UPDATE_SORT_COLUMNS, *value_cols]
    )
    return latest.select(updates.columns)


def orders_from_lines(lines: DataFrame) -> DataFrame:
    """Return one row per order from the line that sorts first, so reruns detect no spurious changes."""
    return min_row_per_key(
        filter_non_null_keys(lines, "order_id"), ["order_id"], ORDER_VALUE_COLUMNS
    )


def orders_with_variant_counts(lines: DataFrame) -> DataFrame:
    """Like ``orders_from_lines``, but also count each order's lines and distinct value combinations."""
    variants = (
        filter_non_null_keys(lines, "order_id")
        .groupBy("order_id", *ORDER_VALUE_COLUMNS)
        .count()
    )
    return min_row_per_key(
        variants,
        ["order_id"],
        ORDER_VALUE_COLUMNS,
        line_count=F.sum("count"),
        variant_count=count("*"),
    )


def _count_duplicates_single_stage(lines: DataFrame) -> DataFrame:
    """Deduplicate and count with a window: one shuffle, but all duplicates of a line go to one task."""
    window = Window.partitionBy(*LANDING_COLUMNS).orderBy("source_file")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = lines.withColumns(
        {"copy_no": row_number().over(window), "file_no": dense_rank().over(window)}
    )
    counted = numbered.withColumns(
        {
            "copy_count": F.max("copy_no").over(unbounded_window).cast("long"),
            "file_count": F.max("file_no").over(unbounded_window).cast("long"),
        }
    )
    return counted.filter(col("copy_no") == 1).drop("copy_no", "file_no")


def _count_duplicates_two_stage(lines: DataFrame) -> DataFrame:
    """Deduplicate and count by grouping: two shuffles, but with partial aggregation before each."""
    per_file = lines.groupBy(*LANDING_COLUMNS, "source_file").count()
    return per_file.groupBy(*LANDING_COLUMNS).agg(
        F.min("source_file").alias("source_file"),
        F.sum("count").alias("copy_count"),
        count("*").alias("file_count"),
    )


def deduplicate_lines(bronze: DataFrame) -> DataFrame:
    """Return each distinct order line with its first source file, copy count and file count.

    Lines are wide and nearly all unique, so only hot keys, which may have very many duplicates,
    use the two-stage aggregation.
    """
    lines = bronze.select(*LANDING_COLUMNS, "source_file")
    is_hot_key = find_hot_keys(lines, ["row_id", "order_id"])
    if is_hot_key is None:
        return _count_duplicates_single_stage(lines)
    non_skewed_lines = _count_duplicates_single_stage(lines.filter(~is_hot_key))
    return non_skewed_lines.unionByName(
        _count_duplicates_two_stage(lines.filter(is_hot_key))
    )

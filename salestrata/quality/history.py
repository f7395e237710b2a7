"""Integrity checks for the gold sales SCD Type 2 history and its merge inputs."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from salestrata.operators.dedup import filter_non_null_keys, filter_null_keys
from salestrata.operators.history import has_positive_duration
from salestrata.operators.skew import left_join_lookup
from salestrata.operators.timeline import Timeline
from salestrata.schemas import ORDER_VALUE_COLUMNS, VERSION_COLUMNS
from salestrata.storage.workspace import materialize_with_stats


def _count_violations(
    versions: DataFrame, timeline: Timeline, open_end: datetime
) -> DataFrame:
    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    count_exprs = {
        "version_count": F.sum("count"),
        "current_count": sum_counts_if(col("is_current")),
        "repeated_count": F.sum(col("count") - 1),
        "empty_count": sum_counts_if(~has_positive_duration()),
        "bad_end_count": sum_counts_if(
            col("is_current") != (col("end_date") == lit(open_end))
        ),
    }
    version_counts_df = versions.groupBy(*VERSION_COLUMNS).count()
    intervals_df = version_counts_df.groupBy("order_id", "start_date").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.max(when(has_positive_duration(), col("end_date"))).alias("end_date"),
    )
    intervals_df = timeline.with_greatest_before(
        intervals_df, ["start_date"], col("end_date"), "reach"
    )

    # When non-empty versions share a start date, all but the first always count as overlaps.
    non_empty_count = col("version_count") - col("empty_count")
    has_overlap = (non_empty_count > 0) & (col("start_date") < col("reach"))
    has_gap = (non_empty_count > 0) & (col("start_date") > col("reach"))
    return intervals_df.groupBy("order_id").agg(
        *[F.sum(name).alias(name) for name in count_exprs],
        (F.sum(greatest(non_empty_count - 1, lit(0))) + count_if(has_overlap)).alias(
            "overlap_count"
        ),
        count_if(has_gap).alias("gap_count"),
    )


def audit_history(history_df: DataFrame, open_end: datetime) -> DataFrame:
    """Return the orders whose versions violate an integrity rule, with a violation count per rule.

    Each order must have exactly one current version, and only that version ends at ``open_end``.
    There must be no duplicate versions, empty validity intervals, gaps or overlaps.
    """
    versions_df = filter_non_null_keys(history_df, "order_id").select(*VERSION_COLUMNS)
    timeline = Timeline.of(versions_df, ["order_id"])
    counts_df = timeline.per_key(
        versions_df, partial(_count_violations, open_end=open_end)
    )
    violation_columns = [
        "repeated_count",
        "empty_count",
        "bad_end_count",
        "overlap_count",
        "gap_count",
    ]
    return counts_df.filter(
        (col("current_count") != 1) | (greatest(*violation_columns) > 0)
    )


def find_merge_violations(
    lines_df: DataFrame, history_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Return the typed lines and history rows that violate a merge precondition, with the reason."""
    is_current = col("is_current")
    run_timestamp = lit(run_at)
    current_counts_df = (
        filter_non_null_keys(history_df, "order_id")
        .filter(is_current)
        .groupBy("order_id")
        .count()
    )
    duplicate_keys = materialize_with_stats(current_counts_df.filter(col("count") > 1))
    reason = (
        when(col("order_id").isNull(), "null_key")
        .when(is_current & col("count").isNotNull(), "several_current")
        .when(col("start_date") >= run_timestamp, "starts_too_late")
        .when(is_current & (col("end_date") <= run_timestamp), "open_end_passed")
    )
    target_df = left_join_lookup(history_df, duplicate_keys, ["order_id"]).select(
        lit("target").alias("side"), reason.alias("reason"), *VERSION_COLUMNS
    )
    source_df = filter_null_keys(lines_df, "order_id").select(
        lit("source").alias("side"),
        lit("null_key").alias("reason"),
        "order_id",
        *ORDER_VALUE_COLUMNS,
    )
    return target_df.filter(col("reason").isNotNull()).unionByName(
        source_df, allowMissingColumns=True
    )

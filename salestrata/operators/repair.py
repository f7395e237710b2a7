"""Compact and repair a gold sales history with redundant or invalid versions from faulty runs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, least, lit, struct, when

from salestrata.operators.dedup import filter_non_null_keys, filter_null_keys
from salestrata.operators.history import has_positive_duration
from salestrata.operators.timeline import Timeline
from salestrata.schemas import ORDER_VALUE_COLUMNS, VERSION_COLUMNS


def _merge_same_start_versions(
    versions: DataFrame, group_columns: list[str]
) -> DataFrame:
    return versions.groupBy(*group_columns, "start_date").agg(
        bool_or("is_current").alias("is_current"),
        F.max("end_date").alias("end_date"),
        F.sum("merged_count").alias("merged_count"),
    )


def _merge_adjacent_versions(versions: DataFrame, timeline: Timeline) -> DataFrame:
    group_columns = list(timeline.key)
    start = col("start_date")
    intervals = _merge_same_start_versions(versions, group_columns)
    intervals = timeline.with_greatest_before(
        intervals, ["start_date"], col("end_date"), "reach"
    )
    island_start = when(col("reach").isNull() | (start > col("reach")), start)
    intervals = timeline.with_greatest_before(
        intervals, ["start_date"], island_start, "earlier_start"
    )
    intervals = intervals.withColumn(
        "start_date", coalesce(island_start, "earlier_start")
    )
    return _merge_same_start_versions(intervals, group_columns)


def compact_history(history: DataFrame) -> DataFrame:
    """Merge an order's adjacent or overlapping versions with equal values (gaps and islands).

    Rows with a null order id or an empty validity interval pass through unchanged.
    """
    versions = history.select(
        *VERSION_COLUMNS, lit(1).cast("long").alias("merged_count")
    )
    is_mergeable = col("order_id").isNotNull() & has_positive_duration()
    timeline = Timeline.of(
        versions.filter(is_mergeable), ["order_id", *ORDER_VALUE_COLUMNS]
    )
    return versions.filter(~is_mergeable).unionByName(
        timeline.per_key(versions.filter(is_mergeable), _merge_adjacent_versions)
    )


@dataclass(frozen=True)
class RepairResult:
    """Repair status of each distinct history row, used to derive the repaired and removed rows."""

    verdicts: DataFrame

    @property
    def history(self) -> DataFrame:
        """The repaired history."""
        valid_rows = self.verdicts.filter(col("fault").isNull())
        return valid_rows.select("order_id", *ORDER_VALUE_COLUMNS, "mended.*")

    @property
    def removed(self) -> DataFrame:
        """The distinct removed rows, with the number of ``copies`` removed and the ``reason``."""
        removed_count = col("count") - col("fault").isNull().cast("long")
        reason = coalesce("fault", lit("repeated"))
        removed_rows = self.verdicts.filter(removed_count > 0)
        return removed_rows.select(
            *VERSION_COLUMNS, removed_count.alias("copies"), reason.alias("reason")
        )


def repair_intervals(history: DataFrame, open_end: datetime) -> RepairResult:
    """Ensure each order has no overlaps and at most one current version and open-ended interval.

    Versions with the same start date are deduplicated, preferring a current one, then the latest
    end date. Each end date is capped at the next version's start. Gaps are preserved, and closed
    versions are never reopened.
    """
    order_by = ["start_date", "is_current", "end_date", *ORDER_VALUE_COLUMNS]
    versions = filter_non_null_keys(history, "order_id").select(*VERSION_COLUMNS)
    ranked = Timeline.of(versions, ["order_id"]).per_key(
        versions,
        lambda df, timeline: timeline.with_next(
            df.groupBy(*VERSION_COLUMNS).count(), order_by
        ),
    )

    start = col("start_date")
    next_start = col("next.start_date")
    uncapped_end = when(col("is_current"), lit(open_end)).otherwise(col("end_date"))
    end = least(uncapped_end, next_start)
    is_current = col("is_current") & next_start.isNull()
    classified = ranked.select(
        *VERSION_COLUMNS,
        "count",
        when(next_start == start, "superseded")
        .when(end <= start, "empty")
        .alias("fault"),
        struct(is_current.alias("is_current"), start, end.alias("end_date")).alias(
            "mended"
        ),
    )
    null_key_rows = (
        filter_null_keys(history, "order_id").groupBy(*VERSION_COLUMNS).count()
    )
    null_key_rows = null_key_rows.withColumn("fault", lit("null_key"))
    return RepairResult(classified.unionByName(null_key_rows, allowMissingColumns=True))

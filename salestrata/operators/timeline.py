"""Skew-aware window functions (lag, lead, running max) that split hot keys across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
)

from salestrata.operators.skew import count_keys
from salestrata.session import (
    ROWS_PER_TASK,
    get_shuffle_partitions,
    override_shuffle_partitions,
    estimate_task_count,
)
from salestrata.storage.workspace import materialize

# Slices are hash-partitioned across tasks, so a balanced load needs several slices per task.
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class _ScanDirection:
    """Sort direction and aggregate functions for a running aggregate over ordered rows."""

    sort: Callable[[str], Column]
    across_rows: Callable[[Column], Column]
    across_columns: Callable[[str, str], Column]

    def so_far(
        self, value: Column, key: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*key).orderBy(*map(self.sort, order_by))
        return self.across_rows(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


_FORWARD = _ScanDirection(asc, F.max, greatest)
_BACKWARD = _ScanDirection(desc, F.min, least)


@dataclass(frozen=True)
class Timeline:
    """Skew-aware ordered windows, partitioned by key.

    Non-hot keys use a regular window. Hot keys are range-partitioned into slices; each slice is
    windowed separately and combined with one aggregate value from the preceding slices.
    ``order_by`` must be unique within a key, so aggregate duplicates first. Nulls sort first.

    Use ``Timeline(key)`` when the number of rows per key has a known bound. Otherwise use ``of``,
    which also counts the rows so that larger inputs get more tasks rather than larger ones.
    """

    key: Sequence[str]
    hot: Column | None = None
    row_count: int = 0

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "Timeline":
        """Build a timeline from the key distribution of ``df``; also valid for its aggregates."""
        spark = df.sparkSession
        counts = count_keys(df, key)
        num_tasks = max(
            get_shuffle_partitions(spark), estimate_task_count(spark, counts.row_count)
        )
        return cls(key, counts.hot_among(num_tasks), counts.row_count)

    def per_key(
        self, df: DataFrame, transform: Callable[[DataFrame, "Timeline"], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` separately to hot and non-hot keys and union the results.

        ``transform`` must process each key independently. Non-hot keys are repartitioned first, so
        that all of its steps share one shuffle.
        """
        if self.hot is None:
            return transform(self._spread(df, self.key), self)
        non_hot_result = replace(self, hot=None).per_key(
            df.filter(~self.hot), transform
        )
        return non_hot_result.unionByName(
            transform(df.filter(self.hot), replace(self, hot=lit(True)))
        )

    def with_previous(
        self, df: DataFrame, order_by: Sequence[str], *columns: str
    ) -> DataFrame:
        """Add ``previous``: a struct of the prior row's ``order_by`` and ``columns``, or null."""
        return self._walk(
            df, order_by, struct(*order_by, *columns), "previous", _FORWARD, lag
        )

    def with_next(
        self, df: DataFrame, order_by: Sequence[str], *columns: str
    ) -> DataFrame:
        """Add ``next``: a struct of the next row's ``order_by`` and ``columns``, or null."""
        return self._walk(
            df, order_by, struct(*order_by, *columns), "next", _BACKWARD, lead
        )

    def with_greatest_before(
        self, df: DataFrame, order_by: Sequence[str], value: Column, output_column: str
    ) -> DataFrame:
        """Add ``output_column``: the maximum non-null ``value`` over the key's preceding rows."""
        return self._walk(df, order_by, value, output_column, _FORWARD)

    def _spread(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Repartition, with an explicit partition count for large inputs.

        Spark would size partitions by compressed bytes, which only suits data that fits one task.
        """
        if self.row_count <= ROWS_PER_TASK:
            return df.repartition(*partition_by)
        return df.repartition(
            estimate_task_count(df.sparkSession, self.row_count), *partition_by
        )

    def _walk(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        value: Column,
        output_column: str,
        direction: _ScanDirection,
        offset_func: Callable[[Column], Column] | None = None,
    ) -> DataFrame:
        """Add a running aggregate of ``value`` per key, excluding the current row.

        If ``value`` increases with ``order_by``, the aggregate equals the adjacent row's value, so
        ``offset_func`` (lag or lead) can compute it for non-hot keys.
        """
        if offset_func:
            window_expr = offset_func(value).over(
                Window.partitionBy(*self.key).orderBy(*order_by)
            )
        else:
            window_expr = direction.so_far(value, self.key, order_by)
        if self.hot is None:
            return df.withColumn(output_column, window_expr)
        non_hot_result = self._spread(df.filter(~self.hot), self.key).withColumn(
            output_column, window_expr
        )
        hot_result = self._walk_slices(
            df.filter(self.hot), order_by, value, output_column, direction
        )
        return non_hot_result.unionByName(hot_result)

    def _walk_slices(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        value: Column,
        output_column: str,
        direction: _ScanDirection,
    ) -> DataFrame:
        spark = df.sparkSession
        num_tasks = estimate_task_count(spark, self.row_count)
        num_slices = _SLICES_PER_TASK * max(get_shuffle_partitions(spark), num_tasks)
        range_partitioned = df.repartitionByRange(num_slices, *self.key, *order_by)
        # Materialize because range partition boundaries are nondeterministic across executions.
        with override_shuffle_partitions(spark, num_tasks):
            sliced = materialize(
                range_partitioned.withColumn("_slice", spark_partition_id())
            )
        sliced = sliced.withColumn("_key", struct(*self.key))
        slice_key = ["_key", "_slice"]

        # Only a key that spans a slice boundary has a prefix aggregate: at most one row per slice.
        prefix_aggregates = (
            sliced.groupBy(*slice_key)
            .agg(direction.across_rows(value).alias("_own"))
            .select(
                *slice_key,
                direction.so_far(col("_own"), ["_key"], ["_slice"]).alias("_carried")
            )
            .filter(col("_carried").isNotNull())
        )
        return (
            self._spread(sliced, slice_key)
            .withColumn(output_column, direction.so_far(value, slice_key, order_by))
            .join(broadcast(prefix_aggregates), slice_key, "left")
            .withColumn(
                output_column, direction.across_columns(output_column, "_carried")
            )
            .drop(*slice_key, "_carried")
        )

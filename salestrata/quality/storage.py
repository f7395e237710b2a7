"""Statistics on stored order lines and their data files."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    left,
    length,
    lit,
    substring_index,
    trunc,
    xxhash64,
)

from salestrata.session import override_shuffle_partitions, estimate_task_count
from salestrata.storage.table import Table
from salestrata.storage.workspace import materialize

_IDS_PER_TASK = 1_000_000


def build_compaction_report(silver: Table, files_before: DataFrame) -> DataFrame:
    """Report line, row id and order counts, files before and after, and current size per partition.

    The two distinct counts run sequentially, with shuffle partitions scaled to the line count.
    """
    spark = silver.spark
    lines = silver.read()
    partition_by = silver.current.partition_by
    row_id_counts = lines.groupBy(partition_by).agg(
        count("*").alias("line_count"), count_distinct("row_id").alias("row_id_count")
    )
    order_counts = lines.groupBy(partition_by).agg(
        count_distinct("order_id").alias("order_count")
    )
    with override_shuffle_partitions(
        spark, estimate_task_count(spark, lines.count(), _IDS_PER_TASK)
    ):
        count_dfs = [materialize(row_id_counts), materialize(order_counts)]
    metric_dfs = [
        *count_dfs,
        files_before.groupBy(partition_by).agg(count("*").alias("files_before")),
        silver.data_files()
        .groupBy(partition_by)
        .agg(count("*").alias("files_after"), F.sum("length").alias("bytes_after")),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    metric_columns = [name for name in combined.columns if name not in partition_by]
    return combined.groupBy(partition_by).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def summarize_months_from_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Count lines, orders, updated lines and folders per order month in plain Parquet paths."""
    lines = spark.read.schema(
        "order_id string, order_date date, update_id long"
    ).parquet(*paths)
    file_path = col("_metadata.file_path") if paths else lit("")
    folder = left(
        file_path, length(file_path) - length(substring_index(file_path, "/", -1))
    )
    month = trunc("order_date", "month").alias("order_month")
    orders = lines.groupBy(month, "order_id", xxhash64(folder).alias("folder")).agg(
        count("*").alias("lines"), count("update_id").alias("updated")
    )
    return orders.groupBy("order_month").agg(
        F.sum("lines").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("updated").alias("updated_count"),
        count_distinct("folder").alias("path_count"),
    )

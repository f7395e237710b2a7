"""Data quality checks and summary counts for order lines."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from salestrata.functions.delimited import is_blank
from salestrata.operators.conform import with_parsed_dates
from salestrata.operators.dedup import filter_non_null_keys
from salestrata.operators.skew import left_join_lookup
from salestrata.schemas import LANDING_COLUMNS
from salestrata.storage.workspace import materialize_with_stats


def _is_null_or_blank(name: str) -> Column:
    return col(name).isNull() | is_blank(col(name))


def count_failures_by_file(bronze: DataFrame) -> DataFrame:
    """Count, per source file, the lines that fail each check gold relies on and those that pass all.

    Duplicate row ids are counted as all row ids minus those that occur once. This uses an
    aggregation instead of a join, so heavily duplicated ids do not cause skew.
    """
    checks = {
        "no_order_id": _is_null_or_blank("order_id"),
        "no_customer_id": _is_null_or_blank("customer_id"),
        "no_order_date": col("order_date").isNull(),
        "bad_ship_date": col("has_ship_text") & col("ship_date").isNull(),
        "shipped_before_order": (col("ship_date") < col("order_date")).eqNullSafe(True),
    }
    lines = with_parsed_dates(
        bronze.withColumn("has_ship_text", col("ship_date").isNotNull())
    )
    lines = lines.withColumns(checks).select("source_file", "row_id", *checks)
    is_valid = ~reduce(operator.or_, map(col, checks))

    base_counts = lines.groupBy("source_file").agg(
        count("*").alias("line_count"),
        *[count_if(name).alias(name) for name in checks],
        count("row_id").alias("repeated_row_id"),
        count_if(is_valid & col("row_id").isNull()).alias("clean_count"),
    )
    unique_id_adjustments = (
        filter_non_null_keys(lines, "row_id")
        .groupBy("row_id")
        .agg(
            F.min("source_file").alias("source_file"),
            count("*").alias("copies"),
            count_if(is_valid).alias("clean_count"),
        )
        .filter(col("copies") == 1)
        .select("source_file", lit(-1).alias("repeated_row_id"), "clean_count")
    )
    metric_columns = base_counts.columns[1:]
    combined = base_counts.unionByName(unique_id_adjustments, allowMissingColumns=True)
    return combined.groupBy("source_file").agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )


def find_conflicting_rows(bronze: DataFrame) -> DataFrame:
    """Return each row id delivered with conflicting values, and the columns that differ.

    Deduplication keeps all of these lines, so they are double-counted until the sender resolves the
    conflict. Duplicate ids are found from ``row_id`` alone, and only their lines are compared.
    """

    def name_if_differing(name: str) -> Column:
        # Wrap in a struct so that min and max do not ignore nulls.
        return when(F.min(struct(name)) != F.max(struct(name)), name)

    lines = filter_non_null_keys(bronze, "row_id")
    id_counts = lines.groupBy("row_id").agg(count("*").alias("line_count"))
    duplicate_ids = materialize_with_stats(id_counts.filter(col("line_count") > 1))
    differing_columns = [
        name_if_differing(name) for name in LANDING_COLUMNS if name != "row_id"
    ]
    return (
        left_join_lookup(lines, duplicate_ids, ["row_id"])
        .filter(col("line_count").isNotNull())
        .groupBy("row_id", "line_count")
        .agg(
            concat_ws(",", *differing_columns).alias("differing_columns"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .filter(col("differing_columns") != "")
    )


def count_by_partition(silver: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Count the lines, distinct orders and distinct order dates in each silver partition."""
    orders = silver.groupBy(*partition_by, "order_id", "order_date").count()
    return orders.groupBy(*partition_by).agg(
        F.sum("count").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        count_distinct("order_date").alias("day_count"),
    )

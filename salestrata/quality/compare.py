"""Diff consecutive exports and reconcile layers.

Both sides are unioned and aggregated rather than joined, so duplicate rows and keys cause no fan-out.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    trunc,
)

from salestrata.operators.versions import build_extract_calendar


def diff_exports(extracts_df: DataFrame) -> DataFrame:
    """Count the lines and orders added, removed or changed in each export since the previous one.

    Each row is counted twice: for its own extract date, and as the baseline for the next export.
    """
    calendar_df = broadcast(build_extract_calendar(extracts_df))
    line_columns = [name for name in extracts_df.columns if name != "extract_date"]

    def build_side_tag(
        date_column: str, previous_date_column: str, current_flag: int
    ) -> Column:
        return struct(
            col(date_column).alias("extract_date"),
            col(previous_date_column).alias("previous_date"),
            lit(current_flag).alias("now"),
            lit(1 - current_flag).alias("before"),
        )

    side_tags = array(
        build_side_tag("extract_date", "previous_date", 1),
        build_side_tag("next_date", "extract_date", 0),
    )
    date_columns = ["extract_date", "previous_date"]
    current_count = col("now")
    previous_count = col("before")
    count_exprs = [
        F.sum(current_count).alias("now"),
        F.sum(previous_count).alias("before"),
    ]
    line_counts_df = (
        extracts_df.join(calendar_df, "extract_date")
        .select(*line_columns, inline(side_tags))
        .filter(col("extract_date").isNotNull())
        .groupBy(*date_columns, *line_columns)
        .agg(*count_exprs)
    )
    order_counts_df = line_counts_df.groupBy(*date_columns, "order_id").agg(
        *count_exprs,
        F.sum(greatest(current_count - previous_count, lit(0))).alias("added"),
        F.sum(greatest(previous_count - current_count, lit(0))).alias("removed"),
    )
    has_order_id = col("order_id").isNotNull()
    has_changes = col("added") + col("removed") > 0
    return order_counts_df.groupBy(*date_columns).agg(
        F.sum(current_count).alias("line_count"),
        F.sum("added").alias("lines_added"),
        F.sum("removed").alias("lines_removed"),
        count_if(has_order_id & (previous_count == 0)).alias("orders_added"),
        count_if(has_order_id & (current_count == 0)).alias("orders_removed"),
        count_if(
            has_order_id & (current_count > 0) & (previous_count > 0) & has_changes
        ).alias("orders_changed"),
    )


def count_row_occurrences(dfs_by_name: dict[str, DataFrame]) -> DataFrame:
    """Count occurrences of each distinct row, with one count column named after each input."""
    tagged_dfs = [df.withColumn("_side", lit(name)) for name, df in dfs_by_name.items()]
    union_df = reduce(DataFrame.unionByName, tagged_dfs)
    count_exprs = [count_if(col("_side") == name).alias(name) for name in dfs_by_name]
    return union_df.groupBy(union_df.drop("_side").columns).agg(*count_exprs)


def reconcile_layers(lines_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compare row and order counts between silver and current gold sales by order month."""
    key_columns = [trunc("order_date", "month").alias("order_month"), "order_id"]
    dfs_by_layer = {
        "silver": lines_df.select(key_columns),
        "gold": history_df.filter("is_current").select(key_columns),
    }
    has_order_id = col("order_id").isNotNull()
    silver_count = col("silver")
    gold_count = col("gold")
    by_month = count_row_occurrences(dfs_by_layer).groupBy("order_month")
    return by_month.agg(
        F.sum(silver_count).alias("silver_lines"),
        F.sum(gold_count).alias("gold_rows"),
        count_if(has_order_id & (silver_count > 0) & (gold_count > 0)).alias(
            "orders_in_both"
        ),
        count_if(has_order_id & (gold_count == 0)).alias("orders_only_silver"),
        count_if(has_order_id & (silver_count == 0)).alias("orders_only_gold"),
    )

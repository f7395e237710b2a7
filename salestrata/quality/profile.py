"""Column profiling: completeness, cardinality and frequent values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from salestrata.operators.dedup import max_row_per_key
from salestrata.operators.skew import sketch_frequent_values, left_join_lookup
from salestrata.schemas import quoted
from salestrata.storage.workspace import materialize

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in 16 kB.
_SKETCH_BITS = 14
_MERGE_TASKS = 64


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per input row and column, with the column's ``position`` and ``value``."""
    values = array(*columns).cast("array<string>")
    return df.select(posexplode(values).alias("position", "value"))


def _column_name(columns: Sequence[str]) -> Column:
    return get(lit(list(columns)).cast("array<string>"), "position").alias(
        "column_name"
    )


def _pad_column_positions(metrics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls per column so that an empty table still lists its columns."""
    indices = metrics.sparkSession.range(len(columns), numPartitions=1)
    positions = indices.select(col("id").cast("int").alias("position"))
    return metrics.unionByName(positions, allowMissingColumns=True)


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def profile_completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact counts of rows, non-null values and distinct non-null values per column."""
    value_counts = _unpivot_columns(df, columns).groupBy("position", "value").count()
    grouped = _pad_column_positions(value_counts, columns).groupBy(
        _column_name(columns)
    )
    return grouped.agg(
        _sum_or_zero("count").alias("row_count"),
        _sum_or_zero(when(col("value").isNotNull(), col("count"))).alias(
            "filled_count"
        ),
        count("value").alias("distinct_count"),
    )


def profile_typed_columns(df: DataFrame, group_column: str) -> DataFrame:
    """Return the type, exact counts and numeric sum of all other columns per ``group_column`` value."""
    fields = [field for field in df.schema if field.name != group_column]

    def build_cell(field: StructField) -> Column:
        value = col(quoted(field.name))
        # Adding zero normalizes -0.0 to 0.0.
        number = value + 0 if isinstance(field.dataType, NumericType) else lit(None)
        text = coalesce(number.cast("string"), value.cast("string"))
        return struct(text.alias("value"), number.cast("double").alias("number"))

    cells = df.select(
        group_column,
        posexplode(array(*map(build_cell, fields))).alias("position", "cell"),
    )
    value_counts = cells.groupBy(
        group_column, "position", "cell.value", "cell.number"
    ).count()
    metrics = value_counts.groupBy(group_column, "position").agg(
        F.sum("count").alias("row_count"),
        _sum_or_zero(when(col("value").isNotNull(), col("count"))).alias(
            "filled_count"
        ),
        count("value").alias("distinct_count"),
        F.sum(col("number") * col("count")).alias("value_sum"),
    )
    data_types = lit([field.dataType.simpleString() for field in fields])
    return metrics.select(
        group_column,
        (col("position") + 1).alias("column_position"),
        _column_name([field.name for field in fields]),
        get(data_types, "position").alias("data_type"),
        *metrics.columns[2:],
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile nulls, space-padded values, lengths and approximate cardinality per column in one scan."""
    value = col("value")
    value_stats = _unpivot_columns(df, columns).select(
        "position",
        # Merge in two stages so that no single task receives the sketches of every partition.
        pmod(spark_partition_id(), lit(_MERGE_TASKS)).alias("shard"),
        (value.startswith(" ") | value.endswith(" ")).alias("padded"),
        length(value).alias("length"),
        # Hash first because the sketch ignores empty strings.
        when(value.isNotNull(), xxhash64(value)).alias("fingerprint"),
    )
    shard_stats = value_stats.groupBy("position", "shard").agg(
        count_if(col("length").isNull()).alias("null_count"),
        count_if("padded").alias("padded_count"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        hll_sketch_agg("fingerprint", _SKETCH_BITS).alias("sketch"),
    )
    grouped = _pad_column_positions(shard_stats, columns).groupBy(_column_name(columns))
    return grouped.agg(
        _sum_or_zero("null_count").alias("null_count"),
        _sum_or_zero("padded_count").alias("padded_count"),
        F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return all values with a relative frequency of at least ``support``, and none below half of it.

    Uses fixed-size sketches per column, built in one scan. Counts are overestimated by less than
    ``support / 10`` of the row count.
    """
    top_k = int(2 / support)
    num_counters = int(40 / support)
    cells = _unpivot_columns(df, columns)
    shards = sketch_frequent_values(
        cells, "value", top=top_k, counters=num_counters, by=["position"]
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("position"))
    return (
        shards.withColumn("least", 0.75 * support * total_rows)
        .select("position", "least", inline("frequent"))
        .filter(col("item").isNotNull() & (col("count") >= col("least")))
        .select(
            _column_name(columns),
            col("item").alias("key_value"),
            col("count").alias("approx_count"),
        )
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pair each variant that differs only in case or surrounding spaces with its canonical spelling.

    The most frequent spelling is canonical. Ties go to the least padded, then the last in sort order.
    """
    keys = ["position", "label"]
    value_counts = (
        _unpivot_columns(df, columns).dropna().groupBy("position", "value").count()
    )
    spellings = materialize(value_counts.withColumn("label", lower(trim("value"))))
    scored = spellings.withColumn("tightness", length(trim("value")) - length("value"))
    canonical = max_row_per_key(scored, keys, ["count", "tightness", "value"]).drop(
        "tightness"
    )
    return (
        left_join_lookup(
            spellings, canonical.toDF(*keys, "usual_line_count", "usual_spelling"), keys
        )
        .filter(col("value") != col("usual_spelling"))
        .select(
            _column_name(columns),
            col("value").alias("spelling"),
            col("count").alias("line_count"),
            "usual_spelling",
            "usual_line_count",
        )
    )

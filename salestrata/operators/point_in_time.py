"""Point-in-time join of order lines to the version valid on the ship date, linear in both inputs.

Most orders have only a few versions, which are collected into an array and searched for each line.
For orders with many versions that would be quadratic, so time is split into aligned blocks of
1, 2, 4, ... days instead. Any date range is covered by at most two blocks of each size, and any day
falls in exactly one block of each size. After both sides are aggregated, versions and days are
matched with a one-to-one equi-join on blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_from_unix_date,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    unix_date,
)

from salestrata.functions.dates import (
    first_epoch_day_at_or_after,
    utc_timestamp_at_hour,
)
from salestrata.operators.dedup import filter_non_null_keys
from salestrata.operators.skew import left_join_lookup
from salestrata.schemas import SHIPPING_COLUMNS
from salestrata.storage.workspace import materialize_with_stats

MAX_VERSIONS_PER_ARRAY = 300

_BLOCK_KEY = ["order_id", "level", "block"]


def _version_struct() -> Column:
    """Pack a version into a struct, ordered so that the greatest struct takes precedence."""
    shipping_columns = [col(name).alias(f"known_{name}") for name in SHIPPING_COLUMNS]
    return struct(
        col("start_date").alias("version_start"), *shipping_columns, "end_date"
    )


def _block_index(day: Column) -> Column:
    return call_function("shiftright", day.cast("long"), col("level"))


def _explode_levels(day_ranges: DataFrame) -> DataFrame:
    """Explode each day range into one row per block size (``2 ** level``) that fits within it."""
    max_level = length(F.bin(col("last") - col("first") + 1)) - 1
    return day_ranges.withColumn("level", explode(sequence(lit(0), max_level)))


def _get_valid_day_ranges(versions: DataFrame, hour: int) -> DataFrame:
    """Return the range of days each version is valid at ``hour``, clipped to the lookup range."""
    day_ranges = versions.filter(col("first").isNotNull()).select(
        "order_id",
        greatest("first", first_epoch_day_at_or_after(col("start_date"), hour)).alias(
            "first"
        ),
        least("last", first_epoch_day_at_or_after(col("end_date"), hour) - 1).alias(
            "last"
        ),
        _version_struct().alias("version"),
    )
    return day_ranges.filter(col("first") <= col("last"))


def _get_latest_version_per_block(day_ranges: DataFrame) -> DataFrame:
    first_block = _block_index(col("first") - 1) + 1
    last_block = _block_index(col("last") + 1) - 1
    return (
        _explode_levels(day_ranges)
        .filter(first_block <= last_block)
        .withColumn("block", explode(array_distinct(array(first_block, last_block))))
        .groupBy(*_BLOCK_KEY)
        .agg(F.max("version").alias("version"))
    )


def _lookup_versions_in_blocks(
    lines: DataFrame, versions: DataFrame, hour: int
) -> DataFrame:
    """Return the valid version as ``from_blocks`` for each order and ship date that has one."""
    shipping_days = materialize_with_stats(
        lines.groupBy("order_id")
        .agg(
            collect_set(unix_date("ship_date")).alias("days")
        )  # At most one entry per day.
        .withColumns({"first": array_min("days"), "last": array_max("days")})
    )
    blocks = _get_latest_version_per_block(
        _get_valid_day_ranges(
            left_join_lookup(versions, shipping_days, ["order_id"]), hour
        )
    )
    return (
        _explode_levels(shipping_days.rows.withColumn("day", explode("days")))
        .withColumn("block", _block_index(col("day")))
        .join(blocks, _BLOCK_KEY)
        .groupBy("order_id", date_from_unix_date("day").alias("ship_date"))
        .agg(F.max("version").alias("from_blocks"))
    )


def _lookup_versions_in_arrays(
    lines: DataFrame, versions: DataFrame, hour: int
) -> DataFrame:
    """Add ``version`` to each line. Assumes at most ``MAX_VERSIONS_PER_ARRAY`` per order."""
    version_arrays = versions.groupBy("order_id").agg(
        collect_list(_version_struct()).alias("versions")
    )
    shipped_at = utc_timestamp_at_hour(col("ship_date"), hour)
    valid_versions = F.filter(
        "versions",
        lambda v: (v["version_start"] <= shipped_at) & (v["end_date"] > shipped_at),
    )
    return left_join_lookup(lines, version_arrays, ["order_id"]).withColumn(
        "version", array_max(valid_versions)
    )


def with_version_at_shipping(
    lines: DataFrame, history: DataFrame, hour: int = 12
) -> DataFrame:
    """Join each line to its order's version as of ``hour`` (UTC) on the line's ship date.

    Adds ``version_start`` and a ``known_*`` column per shipping column, all null if no version was
    valid. If versions overlap, the one with the latest start takes precedence.
    """
    versions = filter_non_null_keys(history, "order_id")
    version_counts = versions.groupBy("order_id").agg(count("*").alias("_versions"))
    hot_orders = materialize_with_stats(
        version_counts.filter(col("_versions") > MAX_VERSIONS_PER_ARRAY)
    )
    if hot_orders.row_count == 0:
        enriched = _lookup_versions_in_arrays(lines, versions, hour)
    else:
        is_hot = col("_versions").isNotNull()
        hot_lines = left_join_lookup(lines, hot_orders, ["order_id"]).filter(is_hot)
        block_matches = _lookup_versions_in_blocks(hot_lines, versions, hour)
        joined_lines = left_join_lookup(
            lines, materialize_with_stats(block_matches), ["order_id", "ship_date"]
        )
        non_hot_versions = left_join_lookup(versions, hot_orders, ["order_id"]).filter(
            ~is_hot
        )
        enriched = _lookup_versions_in_arrays(joined_lines, non_hot_versions, hour)
        enriched = enriched.withColumn("version", coalesce("version", "from_blocks"))
    enriched = enriched.withColumn("version", col("version").dropFields("end_date"))
    return enriched.select(*lines.columns, "version.*")

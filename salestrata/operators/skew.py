"""Hot key detection and skew-aware joins.

Aggregations need no skew handling, because Spark partially aggregates each key before the shuffle.
Joins and windows do: adaptive query execution (AQE) splits neither a window nor a join whose other
side has just been aggregated on the join key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, lit, pmod, xxhash64

from salestrata.session import get_shuffle_partitions
from salestrata.storage.workspace import Measured

MIN_HOT_ROWS = 1000

_SHARDS = 32
_MIN_HOT_KEYS_PER_SHARD = 32
_COUNTERS_PER_HOT_KEY = 22
_MIN_TASKS = 16


def sketch_frequent_values(
    df: DataFrame, column: str, *, top: int, counters: int, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the most frequent values in one pass, shuffling sketches instead of values.

    Values are hashed into 32 shards so that no single task merges all sketches. Returns one row per
    group and shard, with its exact ``row_count`` and a ``frequent`` array of up to ``top`` structs
    of ``item`` and ``count``. Counts are overestimated by less than ``3 * row_count / counters``.
    """
    shard = pmod(F.hash(column), lit(_SHARDS)).alias("shard")
    sketch = call_function("approx_top_k", col(column), lit(top), lit(counters))
    return df.groupBy(*by, shard).agg(
        F.count("*").alias("row_count"), sketch.alias("frequent")
    )


def cast_join_key(key: Sequence[str], *dfs: DataFrame) -> list[Column]:
    """Cast the join key columns to their common types across ``dfs`` so they hash consistently."""
    common_schema = reduce(DataFrame.union, [df.select(*key) for df in dfs]).schema
    return [
        col(name).cast(field.dataType)
        for name, field in zip(key, common_schema, strict=True)
    ]


@dataclass(frozen=True)
class KeyCounts:
    """Exact total row count and approximate counts of the most frequent keys by ``fingerprint``."""

    fingerprint: Column
    row_count: int
    largest: dict[int, int]

    def hot_among(self, num_tasks: int) -> Column | None:
        """Return a predicate for keys with more rows than an average task; None if none qualify."""
        threshold = max(MIN_HOT_ROWS, self.row_count / max(num_tasks, _MIN_TASKS))
        hot_fingerprints = [
            item for item, count in self.largest.items() if count > threshold
        ]
        return (
            self.fingerprint.isin(sorted(hot_fingerprints))
            if hot_fingerprints
            else None
        )


def count_keys(
    df: DataFrame, key: Sequence[str], matched_with: DataFrame | None = None
) -> KeyCounts:
    """Count rows and estimate the most frequent keys in one scan of the key columns."""
    key_columns = key if matched_with is None else cast_join_key(key, df, matched_with)
    fingerprint = xxhash64(*key_columns)
    num_tasks = max(get_shuffle_partitions(df.sparkSession), _MIN_TASKS)
    top_k = _MIN_HOT_KEYS_PER_SHARD + 2 * math.ceil(num_tasks / _SHARDS)
    shards = sketch_frequent_values(
        df.select(fingerprint.alias("fingerprint")),
        "fingerprint",
        top=top_k,
        counters=top_k * _COUNTERS_PER_HOT_KEY,
    ).collect()
    top_counts = {item: count for shard in shards for item, count in shard.frequent}
    return KeyCounts(fingerprint, sum(shard.row_count for shard in shards), top_counts)


def find_hot_keys(
    df: DataFrame, key: Sequence[str], matched_with: DataFrame | None = None
) -> Column | None:
    """Return a predicate for keys with more rows than an average shuffle partition.

    Scans the key columns once and returns None if there are no hot keys. There are fewer hot keys
    than partitions, so one row per hot key is always safe to broadcast. The predicate also matches
    the same keys in ``matched_with``.
    """
    return count_keys(df, key, matched_with).hot_among(
        get_shuffle_partitions(df.sparkSession)
    )


def left_join_lookup(
    df: DataFrame, lookup: DataFrame | Measured, key: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with at most one row per key, handling skew in ``df``.

    A ``Measured`` lookup within the session's broadcast threshold is broadcast. Otherwise, non-hot
    keys use a shuffle join, and the few lookup rows for hot keys are broadcast to avoid a shuffle.
    """
    join_keys = list(key)
    if isinstance(lookup, Measured):
        if lookup.fits_broadcast:
            return df.join(broadcast(lookup.rows), join_keys, "left")
        lookup = lookup.rows
    is_hot = find_hot_keys(df, key, matched_with=lookup)
    if is_hot is None:
        return df.join(lookup, join_keys, "left")
    non_hot_joined = df.filter(~is_hot).join(lookup, join_keys, "left")
    return non_hot_joined.unionByName(
        df.filter(is_hot).join(broadcast(lookup.filter(is_hot)), join_keys, "left")
    )

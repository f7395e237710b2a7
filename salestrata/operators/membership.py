"""Filter or split a large table by a set of keys that matches only a few of its rows.

A key set too large to broadcast is reduced to a Bloom filter of bounded size. Only the rows that
pass the filter are shuffled for an exact join; all others avoid the shuffle.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from salestrata.operators.skew import cast_join_key, left_join_lookup
from salestrata.storage.workspace import Measured

# The Bloom filter is broadcast as one row per 64-bit word, which takes about 64 MB at this size.
MAX_FILTER_WORDS = 1 << 21

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_BIT_NUMBER_WIDTH = 6


class KeySplit(NamedTuple):
    """Rows split by key membership.

    ``named`` holds the matched rows, ``moved`` the unmatched rows that were shuffled (Bloom filter
    false positives), and ``in_place`` the unmatched rows that were not shuffled.
    """

    named: DataFrame
    moved: DataFrame
    in_place: DataFrame


def _with_bloom_filter_flag(df: DataFrame, keys: Measured, key: str) -> DataFrame:
    """Add a ``_maybe`` flag that is true for all matching rows, with a false positive rate under 1%.

    Each key sets a few bits of one word. Beyond eight million keys the filter saturates, and the
    false positive rate gradually rises.
    """
    num_words = min(
        max(math.ceil(keys.row_count / _KEYS_PER_WORD), 1), MAX_FILTER_WORDS
    )
    key_hash = xxhash64(*cast_join_key([key], df, keys.rows))

    def bit_mask(index: int) -> Column:
        position = shiftright(
            key_hash, 64 - _BIT_NUMBER_WIDTH * (index + 1)
        ).bitwiseAND(63)
        return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))

    word_index = pmod(key_hash, lit(num_words)).alias("_word")
    key_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(bit_mask, range(_BITS_PER_KEY))
    )
    bloom_filter = keys.rows.groupBy(word_index).agg(bit_or(key_mask).alias("_bits"))
    probed = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    might_contain = (
        col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask) & col(key).isNotNull()
    )
    return probed.withColumn("_maybe", might_contain).drop("_word", "_bits")


def prefilter_by_keys(df: DataFrame, keys: Measured, key: str) -> DataFrame:
    """Return the rows matching ``keys`` without a shuffle, possibly with a few false positives.

    A min/max key predicate is pushed down to skip Parquet row groups outside the key range.
    """
    [join_key] = cast_join_key([key], df, keys.rows)
    min_key, max_key = keys.rows.select(F.min(join_key), F.max(join_key)).first()
    df = df.filter(join_key.between(lit(min_key), lit(max_key)))
    if keys.fits_broadcast:
        return df.join(broadcast(keys.rows.select(key)), key, "left_semi")
    return _with_bloom_filter_flag(df, keys, key).filter("_maybe").drop("_maybe")


def split_by_keys(df: DataFrame, keys: Measured, key: str) -> KeySplit:
    """Split rows by exact membership in ``keys``, which must be distinct."""
    if keys.fits_broadcast:
        broadcast_keys = broadcast(keys.rows.select(key))
        matched, unmatched = (
            df.join(broadcast_keys, key, how) for how in ("left_semi", "left_anti")
        )
        return KeySplit(matched, df.filter(lit(False)), unmatched)
    flagged = _with_bloom_filter_flag(df, keys, key)
    is_matched = col("_named").isNotNull()
    key_lookup = keys.rows.select(key, lit(True).alias("_named"))
    joined = left_join_lookup(flagged.filter("_maybe"), key_lookup, [key])
    splits = (
        joined.filter(is_matched),
        joined.filter(~is_matched),
        flagged.filter(~col("_maybe")),
    )
    return KeySplit(*(split.drop("_maybe", "_named") for split in splits))

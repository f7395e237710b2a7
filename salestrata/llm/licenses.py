"""License notice detection using MinHash LSH, verified by exact shingle containment.

For each notice, a text is split into sliding windows with 50% overlap, sized so that any passage of
the notice's length, plus some slack, fits in one window. MinHashes are computed once for all
notices, over blocks of four shingles. A window collides with a notice on a hash function if any of
its blocks has the notice's MinHash, which always holds when the window's own MinHash is equal.
Windows that collide on every hash of a band are candidates, and are verified against their words.

Texts are processed with built-in Spark functions only. Hashing and the join probe run in a single
codegen stage, and only the few windows that collide with a notice are shuffled.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from salestrata.functions.evaluation import prevent_filter_pushdown
from salestrata.llm.columns import find_all_matches, shingles
from salestrata.llm.keys import document_key
from salestrata.llm.license_notices import COMMON_NOTICES, Notice
from salestrata.operators.skew import left_join_lookup
from salestrata.storage.workspace import materialize, materialize_with_stats

SHINGLE_WORDS = 3
HASHES = 64
MAX_NOTICE_BYTES = 8 << 20

_SHINGLES_PER_BLOCK = 4
# Allow for insertions that make a passage up to this many times the length of its notice.
_SLACK = 1.5
_SIGNATURE_BYTES = HASHES * 32


@dataclass(frozen=True)
class LshBands:
    """LSH banding with ``rows`` hashes per band, and an upper bound on its false negative rate."""

    rows: int
    miss_chance: float

    @property
    def masks(self) -> list[int]:
        """One bitmask per band, as a signed long, that selects the band's hashes."""
        masks = (
            ((1 << self.rows) - 1) << band * self.rows
            for band in range(HASHES // self.rows)
        )
        return [mask - (mask >> 63 << 64) for mask in masks]


def choose_bands(
    num_shingles: int, max_span: int, min_containment: float, max_miss_rate: float
) -> LshBands:
    """Return the most selective banding with a false negative rate of at most ``max_miss_rate``.

    A match contains the required fraction of the notice's ``num_shingles`` distinct shingles within
    ``max_span`` consecutive shingles. The blocks it overlaps then have a Jaccard similarity of at
    least s with the notice, which is also the collision probability per hash. The probability that
    none of b bands of r hashes collides is (1 - s^r)^b.
    """
    min_overlap = math.ceil(round(min_containment * num_shingles, 9))
    spanned_shingles = (
        math.ceil((max_span - 1) / _SHINGLES_PER_BLOCK) + 1
    ) * _SHINGLES_PER_BLOCK
    similarity = min_overlap / (spanned_shingles + num_shingles - min_overlap)
    for rows in range(HASHES, 0, -1):
        miss_rate = (1 - similarity**rows) ** (HASHES // rows)
        if miss_rate <= max_miss_rate:
            return LshBands(rows, miss_rate)
    raise ValueError(
        f"{HASHES} hashes miss containment {min_containment} more often than allowed"
    )


def _extract_words(text: Column | str) -> Column:
    return find_all_matches(lower(text), r"[\p{L}\p{N}]+")


def _shingle_hash(words: Column, start: Column) -> Column:
    return xxhash64(*(get(words, start + offset) for offset in range(SHINGLE_WORDS)))


def _permute_hash(shingle_hash: Column) -> Column:
    """Rehash a shingle with the hash function indexed by the ``function`` column."""
    return xxhash64(shingle_hash.bitwiseXOR(col("function")))


def _explode_hash_indices() -> Column:
    return explode(lit(list(range(HASHES))))


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _build_notice_catalog(
    spark: SparkSession,
    notices: Sequence[Notice],
    min_containment: float,
    max_miss_rate: float,
) -> DataFrame:
    """Return each notice's ``license``, ``wording`` (words), ``reach`` (max span) and ``bands``."""
    if (
        sum(len(notice.text.encode()) + _SIGNATURE_BYTES for notice in notices)
        > MAX_NOTICE_BYTES
    ):
        raise ValueError(
            "the notices are too large to broadcast; scan for them in several runs"
        )
    texts_df = _create_literal_df(
        spark, [{"text": notice.text} for notice in notices], "text: string"
    )
    distinct_shingles = size(
        array_distinct(shingles(_extract_words("text"), SHINGLE_WORDS))
    )
    tokenized = texts_df.select(_extract_words("text"), distinct_shingles).collect()
    rows = []
    for notice_id, (notice, (words, num_shingles)) in enumerate(
        zip(notices, tokenized, strict=True)
    ):
        if not num_shingles:
            raise ValueError(f"{notice.text!r} has fewer than {SHINGLE_WORDS} words")
        max_span = int(_SLACK * (len(words) - SHINGLE_WORDS + 1))
        bands = choose_bands(
            num_shingles, max_span, min_containment, max_miss_rate
        ).masks
        fields = {
            "license": notice.license,
            "wording": words,
            "reach": max_span,
            "bands": bands,
        }
        rows.append({"notice": notice_id} | fields)
    schema = "notice: int, license: string, wording: array<string>, reach: int, bands: array<long>"
    return _create_literal_df(spark, rows, schema)


def _compute_signatures(catalog_df: DataFrame) -> DataFrame:
    words = col("wording")
    starts = sequence(lit(0), size(words) - SHINGLE_WORDS)
    hashes = transform(starts, lambda start: _permute_hash(_shingle_hash(words, start)))
    bit = call_function("shiftleft", lit(1).cast("long"), col("function"))
    return catalog_df.withColumn("function", _explode_hash_indices()).select(
        "notice", "reach", bit.alias("bit"), array_min(hashes).alias("minhash")
    )


def _compute_block_minhashes(docs: DataFrame) -> DataFrame:
    """Compute a ``minhash`` per block and hash function; ``block`` is its starting word offset."""
    words_df = docs.select(document_key("text").alias("key"), "text")
    words_df = words_df.select(
        "key", prevent_filter_pushdown(_extract_words("text")).alias("words")
    )
    last_start = greatest(size("words") - SHINGLE_WORDS, lit(0))
    starts = sequence(lit(0), last_start, lit(_SHINGLES_PER_BLOCK))
    hashes = {
        f"shingle_{offset}": _shingle_hash(col("words"), col("block") + offset)
        for offset in range(_SHINGLES_PER_BLOCK)
    }
    blocks_df = words_df.withColumn("block", explode(starts)).withColumns(hashes)
    minhash = least(*(_permute_hash(col(name)) for name in hashes)).alias("minhash")
    return blocks_df.withColumn("function", _explode_hash_indices()).select(
        "key", "words", "block", minhash
    )


def _find_candidate_windows(docs: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return windows with their words (``passage``) and a hash collision bitmask (``agreed``)."""
    hits_df = _compute_block_minhashes(docs).join(
        broadcast(_compute_signatures(catalog_df)), "minhash"
    )
    stride = (ceil(col("reach") / _SHINGLES_PER_BLOCK) * _SHINGLES_PER_BLOCK).cast(
        "int"
    )
    window_start = col("block") - col("block") % stride
    windows_df = hits_df.withColumn(
        "first_word", explode(array(window_start - stride, window_start))
    )
    passage = F.slice("words", col("first_word") + 1, 2 * stride + (SHINGLE_WORDS - 1))
    return (
        windows_df.filter(col("first_word") >= 0)
        .groupBy("key", "notice", "first_word", passage.alias("passage"))
        .agg(bit_or("bit").alias("agreed"))
    )


def _select_best_matches(
    windows_df: DataFrame, catalog_df: DataFrame, min_containment: float
) -> DataFrame:
    """Select the highest-containment match per document and license; ties go to the earliest."""
    has_band_match = exists(
        "bands", lambda band: col("agreed").bitwiseAND(band) == band
    )
    candidates_df = windows_df.join(broadcast(catalog_df), "notice").filter(
        has_band_match
    )
    notice_shingles = array_distinct(shingles(col("wording"), SHINGLE_WORDS))
    missing_shingles = array_except(
        notice_shingles, shingles(col("passage"), SHINGLE_WORDS)
    )
    containment = (size(notice_shingles) - size(missing_shingles)) / size(
        notice_shingles
    )
    verified_df = candidates_df.withColumn(
        "containment", prevent_filter_pushdown(containment)
    )
    verified_df = verified_df.filter(col("containment") >= min_containment)
    passage = concat_ws(" ", "passage").alias("passage")
    match = struct("license", "containment", "first_word", passage)
    sort_key = struct(-col("containment"), "first_word", "notice")
    return verified_df.groupBy("key", "license").agg(
        min_by(match, sort_key).alias("match")
    )


def _find_matches_by_key(
    docs: DataFrame,
    notices: Sequence[Notice],
    min_containment: float,
    max_miss_rate: float,
) -> DataFrame:
    catalog_df = _build_notice_catalog(
        docs.sparkSession, notices, min_containment, max_miss_rate
    )
    return _select_best_matches(
        _find_candidate_windows(docs, catalog_df), catalog_df, min_containment
    )


def find_notices(
    docs: DataFrame,
    notices: Sequence[Notice] = COMMON_NOTICES,
    *,
    min_containment: float = 0.8,
    max_miss_rate: float = 1e-3,
) -> DataFrame:
    """Return one row per document and detected license, scanning each full text once.

    Words are runs of letters and digits, compared case-insensitively. A window matches if it
    contains at least ``min_containment`` of a notice's three-word shingles. If these fall within
    1.5 times the notice's length, the false negative rate is at most ``max_miss_rate``.

    Each row has ``doc_id``, ``license``, and the best window's ``containment``, ``first_word``
    (zero-based) and ``passage``. Null texts never match, and rows are deduplicated by id and text.
    """
    return _find_matches_by_key(docs, notices, min_containment, max_miss_rate).select(
        "key.doc_id", "match.*"
    )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = COMMON_NOTICES,
    *,
    min_containment: float = 0.8,
    max_miss_rate: float = 1e-3,
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and ``matches`` (see ``find_notices``) per input row.

    Both arrays are empty if the text has no notice, including null and empty texts. Duplicate rows
    and rows with a null id are preserved. Empty input produces empty output.
    """
    best_matches_df = _find_matches_by_key(
        docs, notices, min_containment, max_miss_rate
    )
    matches_df = best_matches_df.groupBy("key").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    keys_df = materialize(docs.select(document_key("text").alias("key")))
    joined_df = left_join_lookup(keys_df, materialize_with_stats(matches_df), ["key"])
    result_df = joined_df.withColumn("matches", coalesce("matches", array()))
    return result_df.select(
        "key.doc_id", col("matches.license").alias("licenses"), "matches"
    )

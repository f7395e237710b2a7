"""Near-duplicate document detection with SimHash (Charikar, 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the
search, so a text with a million copies adds only one row to it.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from salestrata.llm.hamming import FINGERPRINT_BITS, unpack_bits, find_connecting_edges
from salestrata.llm.keys import document_key, deduplicate_by_key
from salestrata.llm.workers import make_text_udf
from salestrata.operators.components import connected_components
from salestrata.operators.skew import left_join_lookup
from salestrata.storage.workspace import materialize, materialize_with_stats

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_BATCH_BYTES = 1 << 20
# Chunks of about 64 KiB ending on a word boundary: small enough for per-bit counts to fit uint16.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield the text's shingles chunk by chunk, carrying trailing words into the next chunk."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        if len(words) >= shingle_words:
            is_short = False
            yield map(
                b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)
            )
    if is_short and words:
        yield [b" ".join(words)]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    total = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.uint16)
        total += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > total, bitorder="little"), "little", signed=True
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    A-Z are lowercased, and words are split on ASCII whitespace. Repeated shingles count each time.
    A text shorter than a shingle is treated as one shingle; null text or text with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(value, shingle_words) for value in encoded],
            pa.int64(),
        )

    return make_text_udf(fingerprint, "long", _BATCH_BYTES)(text)


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the minimum key in its group."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = materialize(docs.select(document_key("text").alias("key"), fingerprint))
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("rows")
        )
    )
    components = connected_components(find_connecting_edges(fingerprints, max_distance))
    duplicates = materialize(
        fingerprints.join(
            components.withColumnRenamed("member", "fingerprint"), "fingerprint", "left"
        )
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = materialize_with_stats(
        duplicates.groupBy("component").agg(F.min("first").alias("leader"))
    )
    lookup = materialize_with_stats(
        left_join_lookup(duplicates, representatives, ["component"]).select(
            "fingerprint", "leader"
        )
    )
    return left_join_lookup(hashed, lookup, ["fingerprint"]).withColumn(
        "leader", coalesce("leader", "key")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Null texts and texts with no words get fingerprint 0,
    which is matched like any other. Duplicate rows are preserved. Rows with a null id are grouped,
    but ``component_id`` is null only if every id in the group is. Empty input gives empty output.
    """
    return _with_group_representatives(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the lowest-id row, unchanged, of each group from ``find_near_duplicate_groups``."""
    groups = _with_group_representatives(docs, shingle_words, max_distance)
    representative_keys = (
        groups.filter(col("key") == col("leader")).select("key").distinct()
    )
    deduplicated = deduplicate_by_key(docs, document_key("text"))
    return deduplicated.join(representative_keys, "key", "left_semi").select("row.*")

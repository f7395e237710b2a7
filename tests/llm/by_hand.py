"""Simple, unoptimized reference implementations of the operators, shared by several tests."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import split_words


def counted_by_hand(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    is_low_quality = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        is_low_quality,
    )


def fingerprint_by_hand(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    parent = list(range(num_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return list(map(find, range(num_nodes)))


def reference_near_duplicate_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> list[list[int]]:
    unsigned = fingerprints.view(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance)
    ).tolist()


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = np.array([fingerprint_by_hand(row[1]) for row in rows], np.uint64)
    roots = reference_connected_components(
        len(rows), reference_near_duplicate_pairs(fingerprints, 4)
    )
    return [
        (row[0], int(fingerprint), rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]


def reference_token_ids(
    tokenizer_name: str, texts: list[str], tokenizer_dir: str | None = None
) -> list[list[int]]:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer_name)
    if tokenizer_name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def get_sequence_lengths(segments, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting its segments are contiguous and fit ``capacity``."""
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())

"""Tests for sequence packing: sum-of-squares placement, padding and document round trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from salestrata.llm.jobs import packed_documents, read_table
from salestrata.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from salestrata.llm.tokens import Vocabulary
from tests.helpers import assert_same_rows, plan_of, collect_tuples
from tests.llm.by_hand import get_sequence_lengths, reference_token_ids
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

VOCABULARY_FILE = "byte_bpe_50k.json"


def test_every_placement_minimises_the_sum_of_squares():
    rng = random.Random(7)
    packer = SumOfSquaresPacker(20)
    fill_levels = Counter()

    def compute_sum_of_squares(window: int, length: int) -> int:
        level_counts = Counter((fill_levels + Counter({window: length})).values())
        return sum(count**2 for level, count in level_counts.items() if level < 20)

    for length in rng.choices(range(1, 21), k=300):
        candidates = [
            window
            for window in [*fill_levels, -1]
            if fill_levels[window] + length <= 20
        ]
        window, offset = packer.place(length)
        assert offset == fill_levels[window]
        assert compute_sum_of_squares(window, length) == min(
            compute_sum_of_squares(candidate, length) for candidate in candidates
        )
        fill_levels[window] += length
        assert packer.unused == 20 * len(fill_levels) - fill_levels.total()
        assert packer.widest_gap == 20 - min(fill_levels.values())


def test_job_packs_every_token_once_with_little_padding(spark, tables):
    doc_ids, texts, *_ = zip(
        *collect_tuples(read_table(spark, str(tables), "documents"))
    )
    token_ids = {
        n: [*ids, 0]
        for n, ids in zip(doc_ids, reference_token_ids(VOCABULARY_FILE, list(texts)))
    }
    packed_df = packed_documents(spark, str(tables))
    pieces = packed_df.collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(piece_tokens.tobytes())
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert np.mean(get_sequence_lengths(pieces, 1024)) > 0.99 * 1024
    assert "Exchange" not in plan_of(packed_df)


def test_only_oversized_documents_are_split_when_min_gap_equals_capacity(spark):
    docs = documents(spark, [(n, generate_text(n, n % 40)) for n in range(300)])
    pieces = pack_documents(
        docs, Vocabulary.load(VOCABULARY_FILE), capacity=64, min_gap=64
    ).collect()
    assert all(
        piece.length == min(64, piece.doc_tokens - piece.start) for piece in pieces
    )
    assert get_sequence_lengths(pieces, 64)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n % 50, generate_text(n, n % 40)) for n in range(200)]
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    input_dfs = [
        documents(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    ]
    assert_same_rows(
        *(pack_documents(docs, vocabulary, capacity=64) for docs in input_dfs)
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(odd_docs):
    packed_df = pack_documents(
        odd_docs, Vocabulary.load(VOCABULARY_FILE), capacity=100, end_id=50256
    )
    pieces = packed_df.coalesce(1).collect()
    assembled = assemble_sequences(packed_df, capacity=100, pad_id=70_000).collect()
    assert sorted(row.length for row in assembled) == sorted(
        get_sequence_lengths(pieces, 100)
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    for row in assembled:
        padding = 0 if row.length.bit_count() == 1 else 100 - row.length
        assert sequences[row.sequence_id][row.length :] == [70_000] * padding

    reconstructed = defaultdict(tuple)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        piece_tokens = sequences[piece.sequence_id][piece.offset :][: piece.length]
        reconstructed[piece.doc_id, piece.doc_number] += tuple(piece_tokens)
    reference_ids = reference_token_ids(
        VOCABULARY_FILE, [row[1] or "" for row in EDGE_CASE_ROWS]
    )
    expected = Counter(
        (row[0], (*ids, 50256)) for row, ids in zip(EDGE_CASE_ROWS, reference_ids)
    )
    assert (
        Counter((doc_id, ids) for (doc_id, _), ids in reconstructed.items()) == expected
    )


def test_empty_input_produces_no_pieces(no_docs):
    assert pack_documents(no_docs, Vocabulary.load(VOCABULARY_FILE)).collect() == []

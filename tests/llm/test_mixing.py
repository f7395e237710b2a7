"""Tests for source mixing: word targets, repetition limits and determinism."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from salestrata.llm.jobs import source_mix, build_default_mix
from salestrata.llm.mix_schedule import Schedule, allocate_capped_shares, permute
from salestrata.llm.mixing import mix_sources
from salestrata.llm.statements import MIX_TARGETS
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, run_duckdb_query, split_words

TARGET_COLUMNS = ["doc_id", "size", "source_size", "target"]


def assert_meets_targets(usage_df) -> None:
    sampled_words = Counter()
    for row in usage_df.collect():
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source, row.target] += row.taken
    assert all(
        abs(count - target) <= 0.5 for (_, target), count in sampled_words.items()
    )


def test_redistributes_excess_over_cap():
    assert allocate_capped_shares(100, [5, 3, 1, 1, 0], [10, 40, 99, 99, 99]) == [
        10,
        40,
        25,
        25,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [0, 30]) == [0, 30]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_each_key_produces_a_distinct_permutation(size):
    orders = [
        permute(np.arange(size), np.full(size, size), np.full(size, key))
        for key in (1, 2)
    ]
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert size < 64 or np.mean(orders[0] == orders[1]) < 0.1


def test_per_shard_counts_are_random_and_sum_to_targets():
    schedule = Schedule(
        np.array([100_005, 20_000, 0]), np.array([30_003, 40_000, 0]), 10, 100, 1
    )
    slots = pa.Table.from_batches(
        map(schedule.slots, range(schedule.shard_count))
    ).to_pandas()
    assert slots.groupby("stream").words.sum().to_dict() == {0: 30_003, 1: 40_000}
    assert not slots.duplicated(["stream", "epoch", "block"]).any()
    assert sorted(slots.shard * 100 + slots.slot) == list(range(7001))
    per_shard = slots[(slots.stream == 0) & (slots.shard < 70)].groupby("shard").size()
    multinomial_std = (100 * 3 / 7 * 4 / 7) ** 0.5
    assert 0.5 * multinomial_std < per_shard.std() < 2 * multinomial_std


def test_single_shard_of_large_mix_is_sampled_independently():
    schedule = Schedule(
        np.array([10**13, 10**12]), np.array([10**13, 2 * 10**12]), 1024, 1024, 0
    )
    assert (
        len(set(schedule.slots(schedule.shard_count // 3)["block"].to_pylist())) == 1024
    )


def test_job_matches_reference_sql_and_meets_targets(spark, tables):
    usage_df = source_mix(spark, str(tables))
    expected = run_duckdb_query(MIX_TARGETS, documents=tables / "documents.parquet")
    assert_same_rows(usage_df.select(TARGET_COLUMNS), expected)
    assert_meets_targets(usage_df)


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_pieces_usage_and_documents_are_consistent(spark):
    sources = ["hot", "hot", "cold", None]
    rows = [
        (n, "\n ".join(f"{n}:{pos}" for pos in range(n % 47)), None, sources[n % 4])
        for n in range(300)
    ]
    weights = {"hot": 1, "cold": 2, None: 1}
    options = {"block_words": 8, "shard_blocks": 50}
    mix = mix_sources(documents(spark, rows), weights, total=0.9, **options)
    word_counts, slots = Counter(), defaultdict(list)
    for piece in mix.pieces().collect():
        word_counts.update(
            f"{piece.doc_id}:{piece.start + pos}" for pos in range(piece.length)
        )
        slots[piece.shard, piece.slot] += range(
            piece.offset, piece.offset + piece.length
        )
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in slots.values()
    )
    assert sum(len(offsets) != 8 for offsets in slots.values()) <= 2 * len(weights)
    assert set(word_counts.values()) == {1, 2}

    texts = collect_tuples(mix.documents().select("doc_id", "text"))
    assert Counter(word for _, text in texts for word in text.split()) == word_counts
    assert all(text in rows[doc_id][1] for doc_id, text in texts)
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert_same_rows(
        mix.usage().select("doc_id", "taken"),
        [(n, words_per_doc[n]) for n in range(300)],
    )
    assert_meets_targets(mix.usage())
    reordered_mix = mix_sources(
        documents(spark, rows[::-1]).repartition(3), weights, total=0.9, **options
    )
    assert_same_rows(reordered_mix.pieces(), mix.pieces())


def test_blocks_contain_piece_words_in_order(odd_docs):
    mix = mix_sources(
        odd_docs, {row[3]: 1 for row in EDGE_CASE_ROWS}, total=2, block_words=64
    )
    piece_rows, word_counts = [], Counter()
    for block in mix.blocks().collect():
        next_offset = 0
        for offset, start, length, doc_id, text in block.pieces:
            assert (offset, length) == (next_offset, len(split_words(text)))
            assert any(
                text in (row[1] or "") for row in EDGE_CASE_ROWS if row[0] == doc_id
            )
            piece_rows.append(
                (*block[:2], offset, block.source, block.epoch, doc_id, start, length)
            )
            word_counts.update(
                (doc_id, pos, word) for pos, word in enumerate(split_words(text), start)
            )
            next_offset += length
        assert next_offset == block.words <= 64
    assert_same_rows(mix.pieces(), piece_rows)
    input_words = [
        (row[0], pos, word)
        for row in EDGE_CASE_ROWS
        for pos, word in enumerate(split_words(row[1]))
    ]
    assert word_counts == Counter(input_words * 2)


def test_handles_edge_case_rows(odd_docs):
    usage_df = build_default_mix(odd_docs).usage()
    expected = run_duckdb_query(
        MIX_TARGETS, documents=odd_docs.select("doc_id", "text", "source")
    )
    assert_same_rows(usage_df.select(TARGET_COLUMNS), expected)
    assert_meets_targets(usage_df)
    two_epochs_df = mix_sources(
        odd_docs, {row[3]: 1 for row in EDGE_CASE_ROWS}, total=2
    ).documents()
    assert_same_rows(
        two_epochs_df,
        [row for row in collect_tuples(odd_docs) if split_words(row[1])] * 2,
    )


def test_handles_empty_input_and_rejects_too_many_sources(no_docs, odd_docs):
    mix = build_default_mix(no_docs)
    assert (
        mix.usage().collect()
        == mix.pieces().collect()
        == mix.documents().collect()
        == []
    )
    assert mix.blocks().collect() == []
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(odd_docs, {}, max_sources=2)

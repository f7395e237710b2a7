"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from itertools import product

import numpy as np
import pytest

from salestrata.llm.hamming import (
    allocate_thresholds,
    unpack_bits,
    find_connecting_edges,
    group_correlated_bits,
)
from salestrata.llm.jobs import near_duplicate_documents, read_table
from salestrata.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.by_hand import (
    fingerprint_by_hand,
    reference_duplicate_groups,
    reference_connected_components,
    reference_near_duplicate_pairs,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def make_edge_case_fingerprints() -> np.ndarray:
    """Generate random values, a dense cluster, values sharing 32 bits and near-threshold pairs."""
    rng = np.random.default_rng(3)

    def flip_random_bits(value, num_bits: int):
        return value ^ np.uint64(
            sum(1 << int(bit) for bit in rng.choice(64, num_bits, False))
        )

    base_values = rng.integers(0, 2**64, 700, np.uint64)
    dense_cluster = [
        flip_random_bits(base_values[0], rng.integers(1, 5)) for _ in range(1000)
    ]
    near_duplicates = [
        flip_random_bits(value, 1 + i % 7)
        for i, value in enumerate([*base_values, *(base_values >> 32)])
    ]
    boundary_values = np.array([0, 1, 2**63, 2**64 - 1], np.uint64)
    return np.unique(
        np.concatenate(
            [
                base_values,
                base_values >> 32,
                dense_cluster,
                near_duplicates,
                boundary_values,
            ]
        )
    ).view(np.int64)


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_rows"),
    [(4, None, 2048), (4, 3, 32), (3, 2, 64), (6, 5, 64)],
)
def test_edges_produce_same_connected_components_as_all_pairs(
    spark, distance, partitions, tile_rows
):
    fingerprints = make_edge_case_fingerprints()
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints.tolist()]
    )
    edges = collect_tuples(
        find_connecting_edges(
            fingerprints_df, distance, partitions=partitions, tile_rows=tile_rows
        )
    )
    index_by_value = {value: i for i, value in enumerate(fingerprints.tolist())}
    components = reference_connected_components(
        len(fingerprints), [(index_by_value[a], index_by_value[b]) for a, b in edges]
    )
    pairs = reference_near_duplicate_pairs(fingerprints, distance)
    assert components == reference_connected_components(len(fingerprints), pairs)
    assert len(edges) < len(pairs)


def test_thresholds_minimise_cost_with_full_recall():
    costs = np.random.default_rng(4).exponential(size=(3, 6, 200)).cumsum(axis=1) ** 3
    costs[:, 0] = 0
    valid_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        cheapest = min(
            valid_allocations, key=lambda units: costs[range(3), units, i].sum()
        )
        assert tuple(thresholds + 1) == cheapest


def test_correlated_bits_share_a_partition():
    bits = unpack_bits(
        np.random.default_rng(5).integers(0, 2**64, 5000, np.uint64)
    ).astype(float)
    correlated_bits = list(range(1, 64, 7))
    bits[:, correlated_bits] = bits[:, [1]]
    partitions = group_correlated_bits(bits.T @ bits / len(bits), 3)
    assert sorted(bit for partition in partitions for bit in partition) == list(
        range(64)
    )
    assert any(set(correlated_bits) <= set(partition) for partition in partitions)


def test_job_matches_all_pairs_reference(spark, tables):
    expected = reference_duplicate_groups(
        collect_tuples(read_table(spark, str(tables), "documents"))
    )
    expected_hex = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in expected
    ]
    assert_same_rows(near_duplicate_documents(spark, str(tables)), expected_hex)


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_handles_edge_case_rows_near_duplicates_and_skew(spark):
    original = generate_text(20, 2000)
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{original.upper()} edit {n}") for n in range(20)
    ]
    rows += [(1000 + n, "the very same text") for n in range(1500)]
    actual = collect_tuples(find_near_duplicate_groups(documents(spark, rows)))
    assert_same_rows(
        [(n, value % 2**64, canonical_id) for n, value, canonical_id in actual],
        reference_duplicate_groups(rows),
    )
    assert {
        canonical_id for doc_id, _, canonical_id in actual if doc_id in range(100, 120)
    } == {100}


def test_shingles_span_chunk_boundaries_in_long_texts(spark):
    gaps = [" " * width for width in (65_533, 65_534, 65_535, 140_000)]
    texts = [
        gap.join(generate_text(n, n).split()) + gap
        for gap in gaps
        for n in (0, 1, 3, 4, 6)
    ]
    texts.append(" ".join(letter * 50_000 for letter in "ABCDÉF"))
    fingerprints_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", simhash("text")
    )
    actual = [value % 2**64 for _, value in sorted(collect_tuples(fingerprints_df))]
    assert actual == list(map(fingerprint_by_hand, texts))


def test_deduplication_keeps_one_unchanged_row_per_group(odd_docs):
    rows = collect_tuples(odd_docs)
    assert_same_rows(drop_near_duplicates(odd_docs), [rows[0], *rows[3:7], *rows[9:]])


def test_empty_input_produces_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()

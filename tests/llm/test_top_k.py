"""Tests for tiled top-k search against brute-force scoring of all pairs."""

import math
import random
import re

import pytest

from salestrata.llm.jobs import nearest_embeddings
from salestrata.llm.statements import NEAREST_EMBEDDINGS
from salestrata.llm.top_k import top_k_by_inner_product
from tests.helpers import assert_same_rows, make_df, plan_of
from tests.llm.corpus import run_duckdb_query, with_conflicting_columns

MAX_INT64 = 2**63 - 1


def make_vectors_df(spark, rows, element_type: str = "long"):
    return with_conflicting_columns(
        make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def brute_force_top_k(
    queries, candidates, k: int, exclude_self: bool = True
) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scored = sorted(
            (
                -max(
                    -MAX_INT64,
                    min(sum(a * b for a, b in zip(query, vector)), MAX_INT64),
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_self
        )
        hits += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return hits


def test_job_matches_reference_sql_without_join(spark, tables):
    result_df = nearest_embeddings(spark, str(tables))
    assert_same_rows(
        result_df,
        run_duckdb_query(NEAREST_EMBEDDINGS, embeddings=tables / "embeddings.parquet"),
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert not re.search("Join|Cartesian|Broadcast", plan_of(result_df))


@pytest.mark.parametrize("exclude_self", [True, False])
def test_multiple_tiles_and_merge_levels_with_ties_and_skew(spark, exclude_self):
    rng = random.Random(8)
    rows = [
        (n, rng.choices(range(-2, 3), k=4) if n % 3 else [2] * 4)
        for n in range(-300, 300)
    ]
    input_dfs = make_vectors_df(spark, rows[::5]), make_vectors_df(spark, rows)
    result_df = top_k_by_inner_product(
        *input_dfs, 7, exclude_self=exclude_self, tile_bytes=3200, fan_in=3
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::5], rows, 7, exclude_self))


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    large_value = 2**31
    rows = [
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [large_value, 3]),
        (4, [MAX_INT64, 0]),
        (5, [-MAX_INT64 - 1, 5]),
    ]
    result_df = top_k_by_inner_product(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), 4
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows, 4))


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 0.5]), (2, [0.25]), (3, [2.0, -1.0, 8.0]), (4, [1.0, 0.5])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, valid_rows[0], *invalid_rows], "float"
    )
    expected = brute_force_top_k(valid_rows, [*valid_rows, valid_rows[0]], 20)
    assert_same_rows(top_k_by_inner_product(vectors_df, vectors_df, 20), expected)


def test_empty_vectors_score_zero_and_empty_inputs_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, []), (2, [])])
    empty_df = make_vectors_df(spark, [])
    assert_same_rows(
        top_k_by_inner_product(vectors_df, vectors_df, 3), [(1, 1, 2, 0), (2, 1, 1, 0)]
    )
    for input_dfs in [
        (vectors_df, empty_df),
        (empty_df, vectors_df),
        (empty_df, empty_df),
    ]:
        assert top_k_by_inner_product(*input_dfs, 3).collect() == []

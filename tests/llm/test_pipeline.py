"""End-to-end tests for the five pipeline stages on realistic, edge-case and empty input."""

import re
from collections import Counter

import pytest

from corpus_pipeline import STAGES, mix_to_weights, remove_near_duplicates, run
from salestrata.llm.jobs import PACKING_VOCABULARY, read_table, build_default_mix
from salestrata.storage.workspace import materialize
from tests.helpers import make_df, plan_of, collect_tuples
from tests.llm.by_hand import (
    counted_by_hand,
    get_sequence_lengths,
    reference_duplicate_groups,
    reference_token_ids,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA, split_words


def test_each_stage_processes_previous_stage_output(spark, tables):
    stage_dfs = [read_table(spark, str(tables), "documents")]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tables))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, quality_filtered, language_filtered, deduplicated, mixed, pieces = (
        df.collect() for df in stage_dfs
    )

    quality = dict(
        collect_tuples(
            read_table(spark, str(tables), "labels").select("doc_id", "quality")
        )
    )
    clean = {
        row
        for row in raw
        if quality.get(row.doc_id) and not counted_by_hand(row.text)[-1]
    }
    assert {row for row in quality_filtered if row.doc_id in quality} == clean
    assert clean <= set(language_filtered) <= set(quality_filtered) < set(raw)
    canonical_ids = {
        canonical_id
        for *_, canonical_id in reference_duplicate_groups(language_filtered)
    }
    assert sorted(deduplicated) == sorted(
        row for row in language_filtered if row.doc_id in canonical_ids
    )

    word_counts = Counter()
    token_counts = Counter()
    packed_counts = Counter()
    for row, ids in zip(
        mixed, reference_token_ids(PACKING_VOCABULARY, [row.text for row in mixed])
    ):
        assert row.n_chars == len(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
        token_counts[row.doc_id] += len(ids) + 1
    assert word_counts == Counter(
        dict(
            collect_tuples(
                build_default_mix(stage_dfs[3]).usage().select("doc_id", "taken")
            )
        )
    )
    for piece in pieces:
        packed_counts[piece.doc_id] += piece.length
    assert (
        packed_counts == token_counts
        and sum(get_sequence_lengths(pieces, 1024)) == token_counts.total()
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_every_stage_handles_edge_case_rows(spark, tables, odd_docs, name, stage):
    result_df = materialize(stage(spark, odd_docs, str(tables)))
    assert result_df.count() > 0
    assert name == "packing" or result_df.dtypes == odd_docs.dtypes


@pytest.mark.usefixtures("no_automatic_broadcast")
@pytest.mark.parametrize("stage", [remove_near_duplicates, mix_to_weights])
def test_texts_and_their_keys_are_each_shuffled_once(spark, tables, stage):
    docs = read_table(spark, str(tables), "documents")
    plan = plan_of(stage(spark, docs, str(tables)))
    assert len(re.findall(r"Exchange hashpartitioning\((cast\()?key", plan)) == 2


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        make_df(spark, schema, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert run(spark, str(tmp_path)).collect() == []

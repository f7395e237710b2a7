"""Tests for text statistics against Python and SQL references, and for quality rule learning."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from salestrata.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from salestrata.llm.jobs import document_quality, read_table
from salestrata.llm.quality import (
    filter_by_quality,
    learn_quality_rules,
    assess_quality,
)
from salestrata.llm.statements import TEXT_STATISTICS
from tests.helpers import assert_same_rows, make_df, plan_of, collect_tuples
from tests.llm.by_hand import counted_by_hand
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_duckdb_query,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_statistics_match_python_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "b ", "#\n", "\n", "é\t", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(400)]
    boundary_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts += [row[1] for row in EDGE_CASE_ROWS] + [boundary_text, boundary_text[:-3]]
    quality_df = documents(spark, list(enumerate(texts))).select(
        assess_quality("text", []).alias("q")
    )
    assert collect_tuples(quality_df.select("q.*").select(COUNT_COLUMNS)) == list(
        map(counted_by_hand, texts)
    )


def test_job_matches_reference_sql_without_python_udfs_or_shuffle(spark, tables):
    quality_df = document_quality(spark, str(tables))
    expected = run_duckdb_query(TEXT_STATISTICS, documents=tables / "documents.parquet")
    assert_same_rows(quality_df.select("doc_id", *COUNT_COLUMNS), expected)
    assert not re.search("Python|Arrow|Exchange", plan_of(quality_df))


def test_learned_rules_classify_held_out_documents_correctly(spark, tables):
    docs, labels = (
        read_table(spark, str(tables), name) for name in ("documents", "labels")
    )
    held_out = col("doc_id") % 2 == 0
    rules = learn_quality_rules(docs, labels.filter(~held_out))
    held_out_df = docs.join(labels.filter(held_out), "doc_id")
    rows = held_out_df.select(
        "quality", assess_quality("text", rules).alias("q")
    ).collect()
    confusion_counts = Counter(
        (row.quality, row.q.kept) for row in rows if not row.q.base_failed
    )
    assert set(confusion_counts) == {(0, False), (1, True)}
    assert not any(row.q.kept for row in rows if row.q.base_failed)


def test_sequential_covering_finds_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(2)

    def generate_samples(count: int):
        features = dict(zip("xyzw", rng.random((4, count))))
        return features, (features["x"] > 0.6) & (features["y"] <= 0.5) | (
            features["z"] > 0.9
        )

    features, true_labels = generate_samples(4000)
    rules = learn_rules(
        features, true_labels ^ (rng.random(4000) < 0.02), np.ones(4000)
    )
    test_features, expected = generate_samples(4000)
    assert (
        np.mean(
            np.any([rule.holds(test_features) for rule in rules], axis=0) == expected
        )
        > 0.98
    )
    rule_features = sorted(
        sorted(condition.feature for condition in rule.conditions) for rule in rules
    )
    assert rule_features == [["x", "y"], ["z"]]
    assert learn_rules(features, rng.random(4000) < 0.2, np.ones(4000)) == []


def test_reports_first_matching_rule(spark):
    high_rule = Rule((Condition("x", True, 5.5),))
    mid_range_rule = Rule((Condition("x", True, 2), Condition("x", False, 8)))
    result_df = spark.range(1, 10, 3).select(
        first_matching_rule([high_rule, mid_range_rule], {"x": col("id")})
    )
    assert collect_tuples(result_df) == [(None,), ("x > 2 AND x <= 8",), ("x > 5.5",)]


def test_handles_edge_case_rows_and_uninformative_labels(spark, odd_docs, no_docs):
    labels = make_df(
        spark, LABELS_SCHEMA, [(1, 0), (8, 1), (8, 1), (-9, None), (None, 0), (404, 0)]
    )
    assert learn_quality_rules(odd_docs, labels) == []
    assert learn_quality_rules(no_docs, make_df(spark, LABELS_SCHEMA, [])) == []
    expected = [
        row for row in collect_tuples(odd_docs) if not counted_by_hand(row[1])[-1]
    ]
    assert_same_rows(filter_by_quality(odd_docs, []), expected)
    assert filter_by_quality(no_docs, []).isEmpty()


def test_identical_texts_with_conflicting_labels_produce_no_rules(spark):
    docs = documents(spark, [(n, generate_text(1, 30)) for n in range(12)])
    assert (
        learn_quality_rules(
            docs, make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(12)])
        )
        == []
    )

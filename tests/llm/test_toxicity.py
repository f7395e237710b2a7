"""Tests for CRF marginals against brute-force enumeration, and for toxicity on held-out texts.

The insults here are nonsense words, made up for the tests.
"""

import random
import re
import tracemalloc
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from salestrata.llm.crf import fit_crf, pair_marginals, tag_marginals
from salestrata.llm.jobs import document_toxicity, read_table
from salestrata.llm.sampling import sample_labelled_texts
from salestrata.llm.toxicity import (
    ToxicityModel,
    fit_tagger,
    fit_toxicity_model,
    predict_toxicity,
)
from salestrata.llm.weak_labels import label_tokens
from tests.helpers import make_df, plan_of, collect_tuples
from tests.llm.corpus import LABELS_SCHEMA, EDGE_CASE_ROWS, documents, generate_text

INSULTS = ["zorblax", "zorblig", "quuxface", "flarp"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Weakly label a corpus with insults in a third of its base texts, plus toxic near-duplicates."""
    texts = [
        f"{generate_text(n, 30)} {'' if n % 3 else INSULTS[n % 4]} {generate_text(-n, 9)}"
        for n in range(300)
    ]
    texts += [f"{generate_text(0, 200, 'öl')} flarp {n}" for n in range(60)]
    labels = [(n, 1, int(n % 3 == 0 or n >= 300)) for n in range(len(texts))]
    docs = documents(spark, list(enumerate(texts)))
    return label_tokens(
        sample_labelled_texts(
            docs, make_df(spark, LABELS_SCHEMA, labels), "toxic", 1000
        )
    )


@pytest.fixture(scope="module")
def tagger(labelled):
    return ToxicityModel(fit_tagger(labelled))


def score_toxicity(docs, tagger) -> list:
    return (
        docs.withColumn("found", predict_toxicity("text", tagger))
        .select("text", "found.*")
        .collect()
    )


def brute_force_marginals(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    tag_sequences = np.array(list(product((0, 1), repeat=len(emissions))))
    transition_scores = [
        sum(transitions[pair] for pair in pairwise([0, *tags]))
        for tags in tag_sequences
    ]
    return np.average(
        tag_sequences,
        axis=0,
        weights=np.exp(tag_sequences @ emissions + transition_scores),
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(11)
    transitions = rng.normal(size=(2, 2))
    sequences = [rng.normal(0, 3, size) for size in (1, 7, 2, 1, 10, 4)]
    start_mask = np.concatenate(
        [np.arange(len(sequence)) == 0 for sequence in sequences]
    )
    actual = pair_marginals(np.concatenate(sequences), transitions, start_mask)[
        :, 1
    ].sum(axis=0)
    expected = [brute_force_marginals(sequence, transitions) for sequence in sequences]
    assert actual == pytest.approx(np.concatenate(expected))
    for chunk_size in (1, 3, 8, 100):
        actual = tag_marginals(
            np.concatenate(sequences), transitions, start_mask, chunk_size
        )
        assert actual == pytest.approx(np.concatenate(expected))


def test_transitions_extend_spans_across_neutral_tokens():
    text = "".join(random.Random(12).choices("123", k=3000))
    tags = (
        np.array(list(re.sub("(?<=1)2+(?=1)", lambda match: "1" * len(match[0]), text)))
        == "1"
    )
    model = fit_crf(np.array([list(text)], np.uint64), tags, np.arange(len(text)) == 0)
    emissions = model.evidence(np.array([[3, 2, 3, 1, 2, 2, 1]], np.uint64))
    probabilities = model.marginals(emissions, np.arange(7) == 0)
    assert (probabilities > 0.5).tolist() == [
        False,
        False,
        False,
        True,
        True,
        True,
        True,
    ]


def test_only_insults_are_tagged_despite_near_duplicates(labelled):
    pairs = (
        pair for tokens, tags in collect_tuples(labelled) for pair in zip(tokens, tags)
    )
    assert {token for token, tag in pairs if tag} == set(INSULTS)


def test_spans_locate_insults_at_any_offset(spark, tagger):
    trailing_insult_text = f"{generate_text(1, 70_000)} flarp"
    texts = [
        "İ \U0001f600 kaki, Zorblax FLARP! nami quuxface",
        "flarp",
        trailing_insult_text,
    ]
    rows = score_toxicity(documents(spark, list(enumerate(texts))).coalesce(1), tagger)
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in rows
    ]
    assert span_texts == [["Zorblax FLARP", "quuxface"], ["flarp"], ["flarp"]]
    assert all(0.5 <= row.score <= 1 for row in rows)


def test_span_detection_ignores_whitespace_length_between_words(tagger):
    gaps = [1, 131_050, 131_060, 400_000]
    texts = [f"kaki zorblax{' ' * gap}flarp nami" for gap in gaps]
    results = [tagger.judge([text])[0].as_py() for text in texts]
    for gap, result in zip(gaps, results):
        assert [(span["start"], span["end"]) for span in result["spans"]] == [
            (5, 17 + gap)
        ]
        assert result["toxic_tokens"] == results[0]["toxic_tokens"]


def test_peak_memory_for_long_text_stays_near_size_of_token_offsets(tagger):
    text = f"{generate_text(2, 1000)} flarp " * 700
    tagger.judge(["kaki"])
    tracemalloc.start()
    [result] = tagger.judge([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(result["spans"]) == 700 and peak < 16 * len(text)


def test_edge_case_rows_are_not_toxic(odd_docs, no_docs, tagger):
    rows = score_toxicity(odd_docs, tagger)
    assert [row.score for row in rows[:4]] == [0.0] * 4
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row.score < 0.5 and not row.spans for row in rows
    )
    assert score_toxicity(no_docs, tagger) == []


def test_uninformative_labels_produce_no_toxic_predictions(spark, odd_docs, no_docs):
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1, 1), (8, 1, 0), (8, 1, 0), (5, 1, None), (None, 1, 1)],
    )
    all_toxic = make_df(
        spark, LABELS_SCHEMA, [(row[0], 1, 1) for row in EDGE_CASE_ROWS]
    )
    for docs, training_labels in [
        (odd_docs, labels),
        (no_docs, labels),
        (odd_docs, all_toxic),
    ]:
        rows = score_toxicity(odd_docs, fit_toxicity_model(docs, training_labels))
        assert all(
            row.score < 0.5 and row.toxic_tokens == 0 and not row.spans for row in rows
        )


def test_manually_labelled_tokens_may_contain_nulls(spark):
    rows = [
        (["you", None, "Flarp-face", "!" * n], [False, None, True, None])
        for n in range(9)
    ]
    rows += [(None, None), ([], [])]
    tagger = fit_tagger(
        make_df(spark, "tokens array<string>, tags array<boolean>", rows)
    )
    [row] = score_toxicity(
        documents(spark, [(1, "you flarp face")]), ToxicityModel(tagger)
    )
    assert [(span.start, span.end) for span in row.spans] == [(4, 14)]


def test_job_predicts_toxicity_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    # Low-quality documents inherit the label of their source text, even if the insults were removed.
    labels = read_table(spark, folder, "labels").filter("quality = 1 OR toxic = 0")
    true_labels = dict(collect_tuples(labels.select("doc_id", "toxic")))
    result_df = document_toxicity(spark, folder)
    rows = result_df.collect()
    assert len(rows) == read_table(spark, folder, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert all(row.spans for row in rows if row.predicted)
    for label, min_recall in {0: 0.995, 1: 0.95}.items():
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(np.array(predictions) == label) >= min_recall
    assert (
        "Exchange" not in plan_of(result_df)
        and plan_of(result_df).count("tag_toxicity(") == 1
    )

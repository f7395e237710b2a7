"""Tests for language identification: codewords, decoding and held-out accuracy."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from salestrata.llm.jobs import document_languages, read_table
from salestrata.llm.language import (
    LanguageModel,
    generate_codewords,
    fit_language_model,
    filter_by_language_confidence,
    detect_language,
)
from tests.helpers import assert_same_rows, plan_of, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (n, generate_text(n, 60, lang), lang) for n in range(20) for lang in SYLLABLES
    ]
    return fit_language_model(documents(spark, rows + EDGE_CASE_ROWS[:4]))


def predict_languages(docs, model) -> list[tuple]:
    return collect_tuples(
        docs.withColumn("found", detect_language("text", model)).select(
            "doc_id", "found.*"
        )
    )


@pytest.mark.parametrize(
    ("count", "least_distance"), [(2, 1), (4, 4), (5, 8), (12, 12), (200, 20)]
)
def test_codewords_meet_minimum_hamming_distance(count, least_distance):
    codewords = generate_codewords(count)
    distances = (codewords[:, None] != codewords).sum(axis=2)[np.triu_indices(count, 1)]
    assert distances.min() >= least_distance


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = generate_codewords(4)
    model = LanguageModel(
        tuple("abcd"), codewords, np.zeros((1, 7)), np.ones_like(codewords)
    )
    for language, codeword in enumerate(codewords):
        one_bit_flipped = codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.decode(3 * one_bit_flipped).argmax(axis=1) == language).all()

    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:3]
    margins = 3 * codewords[[0]]
    reliability = np.ones_like(codewords)
    margins[0, flipped_bits] *= -1
    reliability[0, flipped_bits] = 0.1
    assert model.decode(margins).argmax() == 1
    assert replace(model, reliability=reliability).decode(margins).argmax() == 0


def test_job_predicts_language_of_held_out_documents(spark, tables):
    true_labels = dict(
        collect_tuples(
            read_table(spark, str(tables), "documents").select("doc_id", "lang")
        )
    )
    rows = document_languages(spark, str(tables)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.99
    )


def test_prediction_uses_full_text_and_flags_even_mixtures_as_ambiguous(model):
    long_text = f"{generate_text(1, 3000, 'öl')} {generate_text(2, 30_000, 'ру')}"
    assert model.predict([long_text], 0.2).to_pylist()[0]["lang_pred"] == "ру"
    words_a = generate_text(3, 300, "ka").split()
    words_b = generate_text(4, 300, "ру").split()
    mixtures = [" ".join(words_a[:split] + words_b[split:]) for split in range(301)]
    flagged = np.flatnonzero(
        model.predict(mixtures, 0.2).field("ambiguous").to_pylist()
    )
    assert len(flagged) and 75 < flagged.min() and flagged.max() < 225


def test_handles_edge_case_rows(odd_docs, model):
    predictions = predict_languages(odd_docs, model)
    assert predictions[:4] == [(doc_id, "und", 0.0, True) for doc_id in (1, 2, 3, 4)]
    assert [row[1] for row in predictions[6:13]] == ["ka"] * 6 + ["ру"]
    assert predictions[7] == predictions[8] and all(
        row[1] in SYLLABLES for row in predictions[4:]
    )


def test_filter_keeps_unambiguous_rows_unchanged_without_shuffle(odd_docs, model):
    filtered_df = filter_by_language_confidence(odd_docs, model)
    flags = [ambiguous for *_, ambiguous in predict_languages(odd_docs, model)]
    assert_same_rows(
        filtered_df,
        [row for row, flag in zip(collect_tuples(odd_docs), flags) if not flag],
    )
    assert "Exchange" not in plan_of(filtered_df)


def test_models_trained_on_zero_or_one_language(spark, odd_docs, no_docs):
    empty_model = fit_language_model(no_docs)
    assert {row[1:] for row in predict_languages(odd_docs, empty_model)} == {
        ("und", 0.0, True)
    }
    assert filter_by_language_confidence(odd_docs, empty_model).count() == len(
        EDGE_CASE_ROWS
    )
    monolingual_model = fit_language_model(documents(spark, [(1, "kaki", "ka")]))
    assert {row[1:] for row in predict_languages(odd_docs, monolingual_model)[4:]} == {
        ("ka", 1.0, False)
    }
    assert predict_languages(no_docs, monolingual_model) == []

"""Tests that token counts and IDs match the reference tokenizers regardless of text splitting."""

import json
import random

import pyarrow as pa
import pytest

from salestrata.llm.__main__ import main
from salestrata.llm.jobs import document_token_counts, read_table
from salestrata.llm.tokens import Encoder, Vocabulary, token_count
from tests.helpers import assert_same_rows, plan_of, collect_tuples
from tests.llm.by_hand import reference_token_ids
from tests.llm.corpus import EDGE_CASE_ROWS

FRAGMENTS = [
    *[
        "the",
        "The",
        "a",
        "I'm",
        "'s",
        "'",
        "7",
        "2024",
        ".",
        "!!",
        "ß",
        "İ",
        "Σ",
        "漢字",
        "▁",
    ],
    *[" ", " ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x85", " ", " ", "　"],
    *["́", "᠎", "​", "\x00", "\U0001f600", "<|endoftext|>", "<|startoftext|>", "<s>"],
]


def assert_encoding_matches_reference(name: str, folder: str | None = None) -> Encoder:
    rng = random.Random(6)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)]
    encoder = Encoder(Vocabulary.load(name, folder), batch_bytes=500)
    sliced = pa.array(["not asked for", *texts])[1:]
    ids, offsets = encoder.encode(sliced)
    expected = reference_token_ids(name, texts, folder)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.count(sliced).tolist() == list(map(len, expected))
    for blank_texts in ([], [""], ["", " ", ""]):
        expected_counts = [
            len(reference_token_ids(name, [text], folder)[0]) for text in blank_texts
        ]
        assert (
            encoder.count(pa.array(blank_texts, pa.string())).tolist()
            == expected_counts
        )
        assert len(encoder.encode(pa.array(blank_texts, pa.string()))[0]) == sum(
            expected_counts
        )
    return encoder


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_splitting_texts_preserves_token_ids(name):
    assert b" " in assert_encoding_matches_reference(name).separators


def test_texts_are_not_split_when_tokenizer_needs_context_across_spaces(tmp_path):
    config = json.loads(Vocabulary.load("byte_bpe_50k.json").contents)
    config["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    (tmp_path / "stripping.json").write_text(json.dumps(config))
    assert (
        assert_encoding_matches_reference("stripping.json", str(tmp_path)).separators
        == b""
    )


def test_job_counts_tokens_for_every_document_without_shuffle(spark, tables):
    docs = collect_tuples(
        read_table(spark, str(tables), "documents").select("doc_id", "text")
    )
    counts = map(
        len, reference_token_ids("word_bpe_49k.json", [text for _, text in docs])
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for (doc_id, text), count in zip(docs, counts)
    ]
    counts_df = document_token_counts(spark, str(tables))
    assert_same_rows(counts_df, expected)
    assert (
        "Exchange" not in plan_of(counts_df)
        and plan_of(counts_df).count("count_tokens(") == 1
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    count_col = token_count("text", Vocabulary.load("word_bpe_49k.json"))
    expected = reference_token_ids(
        "word_bpe_49k.json", [row[1] or "" for row in EDGE_CASE_ROWS]
    )
    assert collect_tuples(odd_docs.select(count_col)) == [
        (len(ids),) for ids in expected
    ]
    assert collect_tuples(no_docs.select(count_col)) == []


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="none of"):
        Vocabulary.load("byte_bpe_50k.tiktoken")


def test_job_runs_from_command_line(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr("salestrata.llm.__main__.build_session", lambda: spark)
    main(["document_token_counts", str(tables), "--output", str(tmp_path / "counts")])
    output_df = spark.read.parquet(str(tmp_path / "counts"))
    assert output_df.count() == read_table(spark, str(tables), "documents").count()

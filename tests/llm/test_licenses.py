"""Tests for the license scan against a brute-force check of every notice on every text."""

import random
import re

import pytest

from salestrata.llm.jobs import document_licenses, read_table
from salestrata.llm.license_notices import COMMON_NOTICES, Notice
from salestrata.llm.licenses import choose_bands, find_notices, scan_licenses
from tests.helpers import plan_of, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def extract_trigrams(text: str | None) -> set[tuple]:
    words = tokenize_words(text)
    return set(zip(words, words[1:], words[2:]))


def reference_license_matches(text: str | None, notices=COMMON_NOTICES) -> list[str]:
    text_trigrams = extract_trigrams(text)
    notice_trigrams = [
        (notice.license, extract_trigrams(notice.text)) for notice in notices
    ]
    return sorted(
        {
            name
            for name, trigrams in notice_trigrams
            if len(trigrams & text_trigrams) / len(trigrams) >= 0.8
        }
    )


def test_job_matches_brute_force_reference(spark, tables):
    docs = collect_tuples(
        read_table(spark, str(tables), "documents").select("doc_id", "text")
    )
    scanned_df = document_licenses(spark, str(tables))
    actual = dict(collect_tuples(scanned_df.select("doc_id", "licenses")))
    assert actual == {doc_id: reference_license_matches(text) for doc_id, text in docs}
    assert len({name for names in actual.values() for name in names}) >= 5
    assert not re.search("Python|Arrow", plan_of(scanned_df))


def test_detects_each_notice_at_any_offset_without_false_matches(spark):
    cases = [(notice, offset) for notice in COMMON_NOTICES for offset in range(13)]
    texts = [
        f"{generate_text(offset, offset)} {notice.text.upper()}\n{generate_text(offset, offset % 3)}"
        for notice, offset in cases
    ]
    matches_df = find_notices(documents(spark, list(enumerate(texts))))
    assert not re.search("Python|Arrow", plan_of(matches_df))
    for match, (notice, _), text in zip(
        sorted(matches_df.collect()), cases, texts, strict=True
    ):
        assert (match.license, match.containment) == (notice.license, 1.0)
        assert " ".join(tokenize_words(text)[match.first_word :]).startswith(
            match.passage
        )


def test_edited_notices_match_down_to_containment_threshold(spark):
    rng = random.Random(10)
    notice_words = [f"term{n}" for n in range(62)]
    notices = [Notice("made-up", " ".join(notice_words))]
    texts = []
    for n in range(300):
        edited = list(notice_words)
        for _ in range(n % 9):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = rng.choice([[], ["other"]])
        texts.append(f"{generate_text(n, n)} {' '.join(edited)} {generate_text(n, 50)}")
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))), notices)
    expected = {
        n: reference_license_matches(text, notices) for n, text in enumerate(texts)
    }
    assert dict(collect_tuples(scanned_df.select("doc_id", "licenses"))) == expected
    assert 30 < sum(map(bool, expected.values())) < 280


def test_chooses_most_selective_bands_within_false_negative_limit():
    short_bands = choose_bands(1, 1, 0.8, 1e-3)
    long_bands = choose_bands(200, 300, 0.8, 1e-3)
    assert (
        short_bands.rows,
        long_bands.rows,
        choose_bands(200, 300, 1.0, 1e-3).rows,
    ) == (1, 2, 3)
    assert (
        short_bands.miss_chance == pytest.approx(0.75**64)
        and long_bands.miss_chance <= 1e-3
    )
    assert sum(mask % 2**64 for mask in long_bands.masks) == 2**64 - 1
    with pytest.raises(ValueError, match="more often"):
        choose_bands(200, 300, 0.05, 1e-3)


def test_handles_edge_case_rows(spark, no_docs):
    trailing_notice_text = f"{generate_text(1, 70_000)} All rights reserved. Released under the MIT License"
    split_notice_text = (
        f"GNU General Public License {generate_text(2, 99)} Public License, version 3"
    )
    rows = [
        (20, trailing_notice_text),
        (None, "all rights reserved " * 3000),
        *[(21, "CC BY 4.0")] * 2,
    ]
    actual = collect_tuples(
        scan_licenses(
            documents(spark, [*EDGE_CASE_ROWS, (22, split_notice_text), *rows])
        )
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + 5
    assert sorted(
        (doc_id or 0, names) for doc_id, names, matches in actual if names or matches
    ) == [
        (0, ["Proprietary"]),
        (20, ["MIT", "Proprietary"]),
        *[(21, ["CC-BY-4.0"])] * 2,
    ]
    assert scan_licenses(no_docs).collect() == []
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(no_docs, [Notice("short", "MIT License")])

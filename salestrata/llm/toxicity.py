"""Tag toxic spans with a linear-chain conditional random field (CRF) and score whole documents.

Tokens are runs of letters. The CRF's features are each token's word, prefix, suffix and neighbours,
so it generalizes to unseen forms of a known stem. Forward-backward computes each token's marginal
probability of being toxic. Consecutive tokens that reach a threshold form spans. The score is based
on the sum of their probabilities, both absolute and relative to the text length.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    size,
    xxhash64,
)

from salestrata.llm.crf import ChainCrf, fit_crf
from salestrata.llm.letters import case_fold_letters
from salestrata.llm.sampling import balanced_sample, sample_labelled_texts
from salestrata.llm.weak_labels import label_tokens
from salestrata.llm.workers import broadcast_model, make_text_udf
from salestrata.storage.workspace import materialize

_PREFIX_LETTERS = 5
_SUFFIX_LETTERS = 4
_PASSAGE_TOKENS = 16
_MAX_PASSAGE_BYTES = 2048
_BATCH_BYTES = 1 << 18
# Text is hashed in chunks that end at the first whitespace after this many characters.
_CHUNK_PATTERN = re.compile(r".{1,131072}\S*", re.DOTALL)
_HASH_BASE = 0x9E3779B97F4A7C15
# Hash offsets that distinguish the word, prefix, suffix, previous-word and next-word features.
_FEATURE_KINDS = np.arange(5, dtype=np.uint64)[:, None] << np.uint64(56)
# Tokens below this probability are excluded from spans and the score. A high score is therefore
# always backed by spans, and a non-toxic text's score does not grow with its length.
_MIN_PROBABILITY = 0.25
_NEWTON_STEPS = 40
_RESULT_TYPE = (
    "score double, spans array<struct<start: long, end: long, chance: double>>, "
    "toxic_tokens double, n_tokens long"
)


class _TokenBatch(NamedTuple):
    """Flattened tokens of several texts, with each token's text index and offsets in that text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    begins: np.ndarray


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _hash_words(stretch: re.Match) -> np.ndarray:
    """Return one column per token: start, end, and the hashes of its word, prefix and suffix."""
    letters = case_fold_letters(f"{stretch[0]} ")
    start, end = (np.flatnonzero(np.diff(letters != 0)) + 1).reshape(-1, 2).T
    # Prefix sums of a polynomial hash let any substring be hashed in constant time.
    sums = (letters * _powers(_HASH_BASE, len(letters))).cumsum()
    inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(letters))

    def hash_range(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (sums[right - 1] - sums[left - 1]) * inverse_powers[left - 1]

    prefix = hash_range(start, np.minimum(start + _PREFIX_LETTERS, end))
    suffix = hash_range(np.maximum(end - _SUFFIX_LETTERS, start), end)
    offsets = start + stretch.start(), end + stretch.start()
    return np.array([*offsets, hash_range(start, end), prefix, suffix], np.uint64)


def _iter_feature_chunks(texts: list[str]) -> Iterator[tuple[_TokenBatch, np.ndarray]]:
    """Yield tokens and features per chunk, buffering the last token until its successor is read."""
    joined = " ".join(["", *texts, ""])
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    # Sentinel tokens at both ends give the first and last real tokens a neighbour.
    buffer, end_sentinel = (
        np.full((5, 1), offset, np.uint64) for offset in (0, len(joined))
    )
    for words in chain(
        map(_hash_words, _CHUNK_PATTERN.finditer(joined)), [end_sentinel]
    ):
        buffer = np.hstack([buffer[:, -2:], words])
        offsets = buffer[:2].astype(np.int64)
        hashes = buffer[2]
        text_index = np.searchsorted(text_starts, offsets[0], side="right") - 1
        same_text = np.diff(text_index) == 0
        start, end = offsets[:, 1:-1] - text_starts[text_index[1:-1]]
        features = [
            *buffer[2:, 1:-1],
            hashes[:-2] * same_text[:-1],
            hashes[2:] * same_text[1:],
        ]
        yield _TokenBatch(
            text_index[1:-1], start, end, ~same_text[:-1]
        ), features + _FEATURE_KINDS


def _tokenize(
    texts: list[str], transform: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> tuple[_TokenBatch, np.ndarray]:
    """Return all tokens and their features, applying ``transform`` to each chunk's features."""
    chunks = (
        (*tokens, transform(features))
        for tokens, features in _iter_feature_chunks(texts)
    )
    *tokens, transformed = map(np.hstack, zip(*chunks, strict=True))
    return _TokenBatch(*tokens), transformed


def fit_tagger(labelled: DataFrame, *, passages: int = 10_000) -> ChainCrf:
    """Fit a CRF on rows of ``tokens`` and boolean ``tags``, hand-labelled or from ``label_tokens``.

    Rows are split into 16-token passages, and those over 2 KiB are dropped. Training uses at most
    ``passages`` of the rest, half of them containing a toxic token. Null tokens are treated as
    empty and null tags as false. With no toxic training tokens, the tagger flags nothing.
    """
    starts = sequence(lit(1), greatest(size("tokens"), lit(1)), lit(_PASSAGE_TOKENS))
    chunked = labelled.withColumn("first", explode(starts)).select(
        F.slice("tokens", col("first"), _PASSAGE_TOKENS).alias("tokens"),
        F.slice("tags", col("first"), _PASSAGE_TOKENS).alias("tags"),
    )
    eligible = chunked.filter(
        octet_length(concat_ws("", "tokens")) <= _MAX_PASSAGE_BYTES
    )
    is_toxic = array_contains("tags", True).eqNullSafe(True)
    sample = balanced_sample(eligible.dropna().withColumn("label", is_toxic), passages)
    ordered = (
        sample.withColumn("digest", xxhash64("tokens", "tags"))
        .toArrow()
        .sort_by("digest")
    )
    texts, char_tags = [], []
    for words, tags in zip(
        ordered["tokens"].to_pylist(), ordered["tags"].to_pylist(), strict=True
    ):
        padded_words = [f"{word or ''} " for word in words]
        texts.append("".join(padded_words))
        char_tags.append(np.repeat(np.array(tags, bool), list(map(len, padded_words))))
    tokens, features = _tokenize(texts)
    tags = [
        char_tags[i][start] for i, start in zip(tokens.text, tokens.start, strict=True)
    ]
    return fit_crf(features, np.array(tags, bool), tokens.begins)


def _extract_spans(
    tokens: _TokenBatch, probs: np.ndarray, text_count: int
) -> pa.ListArray:
    flagged = np.flatnonzero(probs >= _MIN_PROBABILITY)
    run_starts = np.flatnonzero(
        (np.diff(flagged, prepend=-2) > 1) | tokens.begins[flagged]
    )
    end, max_prob = (
        np.maximum.reduceat(x[flagged], run_starts) for x in (tokens.end, probs)
    )
    first_token = flagged[run_starts]
    spans = pa.StructArray.from_arrays(
        [tokens.start[first_token], end, max_prob], ["start", "end", "chance"]
    )
    offsets = np.searchsorted(tokens.text[first_token], range(text_count + 1))
    return pa.ListArray.from_arrays(offsets, spans)


def _build_score_features(toxic_tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    percent = 100 * toxic_tokens / np.maximum(n_tokens, 1)
    return np.column_stack(
        [np.ones(len(percent)), np.log1p(toxic_tokens), np.log1p(percent)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and logistic scoring weights. By default, one span marks a text as toxic."""

    tagger: ChainCrf
    score_weights: tuple[float, ...] = (-3.0, 5.0, 1.0)

    def judge(self, texts: list[str]) -> pa.StructArray:
        """Score each text, returning the fields described in ``predict_toxicity``."""
        tokens, emissions = _tokenize(texts, self.tagger.evidence)
        probs = self.tagger.marginals(emissions, tokens.begins)
        toxic_tokens = np.bincount(
            tokens.text, probs * (probs >= _MIN_PROBABILITY), len(texts)
        )
        n_tokens = np.bincount(tokens.text, minlength=len(texts))
        score = _sigmoid(
            _build_score_features(toxic_tokens, n_tokens) @ self.score_weights
        )
        fields = {
            "score": score * (n_tokens > 0),
            "spans": _extract_spans(tokens, probs, len(texts)),
            "toxic_tokens": toxic_tokens.astype(float),
            "n_tokens": n_tokens,
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the score weights to document-level labels, using the current weights as the prior."""
    scored = sample.select(
        "doc_id", "label", "weight", predict_toxicity("text", model).alias("it")
    )
    rows = scored.select(
        "doc_id", "label", "weight", "it.toxic_tokens", "it.n_tokens"
    ).collect()
    _, label, weight, toxic_tokens, n_tokens = (
        np.array(sorted(rows), float).reshape(-1, 5).T
    )
    if label.all() or not label.any():
        return model
    features = _build_score_features(toxic_tokens, n_tokens)
    prior = np.array(model.score_weights)
    weight = weight / weight.mean()
    coefficients = prior
    for _ in range(_NEWTON_STEPS):
        score = _sigmoid(features @ coefficients)
        gradient = features.T @ (weight * ((label != 0) - score)) - (
            coefficients - prior
        )
        hessian = (features.T * weight * score * (1 - score)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(np.abs(step).max(), 1)
    return ToxicityModel(model.tagger, tuple(coefficients))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, sample_size: int = 10_000
) -> ToxicityModel:
    """Train on at most ``sample_size`` documents that have a non-null ``toxic`` in ``labels``.

    The tagger is fitted to weak token labels from ``label_tokens``, and the score is calibrated on
    the document labels. Unless both classes are present, the model flags nothing as toxic.
    """
    sample = materialize(sample_labelled_texts(docs, labels, "toxic", sample_size))
    return _calibrate_model(ToxicityModel(fit_tagger(label_tokens(sample))), sample)


def predict_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of the full text's ``score`` (0 to 1), its toxic ``spans`` and two counts.

    A span is a run of tokens that each have a toxicity probability of at least 0.25. ``start`` and
    ``end`` are code point offsets, and ``chance`` is the span's maximum probability.
    ``toxic_tokens`` sums the token probabilities in all spans, and ``n_tokens`` is the token count.
    Null text or text with no letters scores 0. Rows are scored independently, so duplicate rows get
    identical results.
    """
    model_broadcast = broadcast_model(model)

    def tag_toxicity(texts: pa.Array) -> pa.Array:
        return model_broadcast.value.judge(texts.to_pylist())

    return make_text_udf(tag_toxicity, _RESULT_TYPE, _BATCH_BYTES)(text)

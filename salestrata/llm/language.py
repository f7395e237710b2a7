"""Language identification using error-correcting output codes.

Each language is assigned a codeword of +1 and -1 (Dietterich and Bakiri, 1995). For each bit, a
logistic classifier on hashed character n-grams separates the two sets of languages. A text is
assigned to the codeword nearest its predicted bits under loss-weighted decoding (Escalera, Pujol
and Radeva, 2010), which weights each bit by its accuracy for that language.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from salestrata.llm.letters import case_fold_letters
from salestrata.llm.sampling import balanced_sample
from salestrata.llm.workers import broadcast_model, make_text_udf

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_SLOT_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Scores accumulate up to about this many n-grams and are averaged beyond that. Confidence is
# therefore low for short texts, and for long texts that mix two languages evenly.
_SATURATION = 256
_LETTERS_PER_CHUNK = 1 << 14
_BATCH_BYTES = 1 << 20
_LEARNING_RATE = 0.15
_EPOCHS = 3
_MIN_TRAINING_STEPS = 3000


class _Example(NamedTuple):
    language: int
    slots: np.ndarray
    running_counts: np.ndarray


def generate_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Return a +1/-1 codeword per language: exhaustive for few languages, well separated for many."""
    num_bits = math.ceil(10 * math.log2(max(num_languages, 1)))
    num_splits = 2 ** max(num_languages - 1, 0) - 1
    if num_splits <= num_bits:
        return (
            np.arange(1, num_splits + 1) >> np.arange(num_languages)[:, None] & 1
        ) * 2.0 - 1
    balanced_code = np.tile(np.resize([1.0, -1.0], num_languages)[:, None], num_bits)
    rng = np.random.default_rng(seed)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield letter n-gram hash slots in chunks. Runs of non-letters collapse to one separator."""
    code_points = case_fold_letters(f" {text} ")
    code_points = code_points[
        np.append(True, (code_points[1:] | code_points[:-1]) != 0)
    ]
    for start in range(0, len(code_points), _LETTERS_PER_CHUNK):
        chunk = code_points[
            start : start + _LETTERS_PER_CHUNK + _MAX_NGRAM_LENGTH - 1
        ] + np.uint32(1)
        hashes = [chunk * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + chunk[offset:]) * _HASH_MULTIPLIER)
        yield np.concatenate([h[:_LETTERS_PER_CHUNK] for h in hashes]) >> (
            32 - _SLOT_BITS
        )


def _damping_factor(ngram_count: int) -> float:
    return _SATURATION / (_SATURATION + ngram_count)


def _compute_margins(weights: np.ndarray, chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Return the log-odds of each codeword bit."""
    total, count = np.zeros(weights.shape[1]), 0
    for slots in chunks:
        total += np.ones(len(slots), np.float32) @ weights.take(slots, axis=0)
        count += len(slots)
    return total * _damping_factor(count)


@dataclass(frozen=True)
class LanguageModel:
    """Codewords, a linear classifier per bit (1 MiB each), and per-language decoding weights."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of per-bit log-odds to a probability distribution over languages."""
        loss = np.logaddexp(0, -margins) @ (self.reliability * (self.code > 0)).T
        loss += np.logaddexp(0, margins) @ (self.reliability * (self.code < 0)).T
        likelihoods = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str], min_lead: float) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``ambiguous`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        ambiguous = np.ones(len(texts), bool)
        valid_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_rows and self.languages:
            margins = [
                _compute_margins(self.weights, _hash_ngrams(texts[row]))
                for row in valid_rows
            ]
            probs = self.decode(np.array(margins))
            runner_up, best = np.sort(np.pad(probs, ((0, 0), (1, 0))))[:, -2:].T
            labels[valid_rows] = np.array(self.languages, object)[probs.argmax(axis=1)]
            score[valid_rows], ambiguous[valid_rows] = best, best - runner_up < min_lead
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), score, ambiguous],
            ["lang_pred", "score", "ambiguous"],
        )


def _count_ngrams(texts: pa.Array) -> pa.Array:
    columns = {"slots": [], "running_counts": []}
    for text in texts.to_pylist():
        slots, counts = np.unique(
            np.concatenate(list(_hash_ngrams(text))), return_counts=True
        )
        columns["slots"].append(slots.astype(np.int32))
        columns["running_counts"].append(counts.cumsum(dtype=np.int32))
    arrays = [pa.array(column, pa.list_(pa.int32())) for column in columns.values()]
    return pa.StructArray.from_arrays(arrays, list(columns))


def _sample_excerpts(
    examples: list[_Example], epochs: int, rng: np.random.Generator
) -> Iterator[tuple[int, np.ndarray]]:
    """Sample 32 to 2,048 n-grams from across each text, so the model also learns short texts."""
    for _ in range(epochs):
        for index in rng.permutation(len(examples)):
            language, slots, running_counts = examples[index]
            draws = rng.integers(running_counts[-1], size=int(2 ** rng.uniform(5, 11)))
            yield language, slots[np.searchsorted(running_counts, draws, side="right")]


def _fit(
    languages: tuple[str, ...], examples: list[_Example], seed: int
) -> LanguageModel:
    """Train each bit's logistic classifier with Adagrad, then measure its per-language accuracy."""
    rng = np.random.default_rng(seed)
    code = generate_codewords(len(languages), seed)
    weights = np.zeros((1 << _SLOT_BITS, code.shape[1]), np.float32)
    correct = np.ones_like(code)
    if len(languages) < 2:
        return LanguageModel(languages, code, weights, correct)
    squared_gradients = np.full_like(weights, 0.1)
    epochs = max(_EPOCHS, _MIN_TRAINING_STEPS // len(examples))
    for language, excerpt in _sample_excerpts(examples, epochs, rng):
        slots, counts = np.unique(excerpt, return_counts=True)
        error = (code[language] - np.tanh(_compute_margins(weights, [excerpt]) / 2)) / 2
        gradient = np.outer(counts * _damping_factor(len(excerpt)), error).astype(
            np.float32
        )
        squared_gradients[slots] = accumulated = squared_gradients[slots] + gradient**2
        weights[slots] += _LEARNING_RATE * gradient / np.sqrt(accumulated)
    for language, excerpt in _sample_excerpts(examples, 1, rng):
        correct[language] += _compute_margins(weights, [excerpt]) * code[language] > 0
    return LanguageModel(
        languages, code, weights, correct / correct.mean(axis=1, keepdims=True)
    )


def fit_language_model(
    docs: DataFrame, *, sample_size: int = 2000, seed: int = 0
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``sample_size`` documents, balanced by language.

    Rows with no language or no letters are ignored; if none remain, the model has no languages.
    Executors reduce each full text to counts over at most 262,144 hash slots before collection.
    """
    usable = docs.select("text", col("lang").alias("label")).filter(
        col("text").rlike(r"\p{L}")
    )
    counts_type = "slots array<int>, running_counts array<int>"
    count_ngrams = make_text_udf(_count_ngrams, counts_type, _BATCH_BYTES)
    ngram_counts = balanced_sample(usable, sample_size).select(
        "label", xxhash64("text").alias("digest"), count_ngrams("text").alias("ngrams")
    )
    sample = ngram_counts.toArrow()
    order = pc.sort_indices(
        sample, [("label", "ascending"), ("digest", "ascending")]
    ).to_pylist()
    labels = sample["label"].to_pylist()
    ngrams = sample["ngrams"]
    languages = tuple(sorted(set(labels)))

    def build_example(row: int) -> _Example:
        slots, running_counts = (
            field.values.to_numpy() for field in ngrams[row].values()
        )
        return _Example(languages.index(labels[row]), slots, running_counts)

    return _fit(languages, list(map(build_example, order)), seed)


def detect_language(
    text: Column | str, model: LanguageModel, *, min_lead: float = 0.2
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for the full text.

    A text is ambiguous if its top two scores differ by less than ``min_lead``; ties are broken
    alphabetically. Null texts and texts without letters are ``und`` and ambiguous with score 0, as
    are all texts if the model has no languages. Identical texts get identical results.
    """
    model_broadcast = broadcast_model(model)

    def predict_language(texts: pa.Array) -> pa.Array:
        return model_broadcast.value.predict(texts.to_pylist(), min_lead)

    result_type = "lang_pred string, score double, ambiguous boolean"
    return make_text_udf(predict_language, result_type, _BATCH_BYTES)(text)


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, *, min_lead: float = 0.2
) -> DataFrame:
    """Keep the rows whose language is unambiguous, or all rows if the model has no languages."""
    if not model.languages:
        return docs
    return docs.filter(~detect_language("text", model, min_lead=min_lead)["ambiguous"])

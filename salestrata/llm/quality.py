"""Quality filtering with two fixed base rules and a decision list learned from labelled documents.

The list is a few interpretable rules such as ``symbols_per_word > 0.4``. Statistics and rules are
Spark expressions, so evaluating a corpus takes a single scan with no shuffle or Python worker.
"""

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, xxhash64

from salestrata.functions.evaluation import prevent_filter_pushdown
from salestrata.llm.columns import let
from salestrata.llm.decision_list import Rule, first_matching_rule, learn_rules
from salestrata.llm.sampling import sample_labelled_texts
from salestrata.llm.text_statistics import text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Features available to rules: ratios of two statistics, so they are comparable across text lengths.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}


def _build_features(
    statistics: Column, names: Collection[str] = tuple(_RATIOS)
) -> dict[str, Column]:
    return {
        name: statistics[numerator] / greatest(statistics[denominator], lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
        if name in names
    }


def _fails_base_rules(statistics: Column) -> Column:
    word_count = statistics["n_words"]
    repeat_count = statistics["n_repeat_words"]
    return (word_count < MIN_WORDS) | (
        100 * repeat_count > MAX_REPEAT_PERCENT * word_count
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 10_000,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules for documents that pass the base rules but have ``quality`` 0 in ``labels``.

    Rules are fitted on the statistics of at most ``sample_size`` labelled documents. Null labels
    and labels of unknown documents are ignored. Returns no rules unless both classes are present.
    """
    sample_df = sample_labelled_texts(docs, labels, "quality", sample_size)
    stats_df = sample_df.withColumn(
        "statistics", prevent_filter_pushdown(text_statistics("text"))
    )
    train_df = stats_df.filter(~_fails_base_rules(col("statistics")))
    features = [
        value.alias(name) for name, value in _build_features(col("statistics")).items()
    ]
    rows = sorted(
        train_df.select(xxhash64("doc_id"), "label", "weight", *features).collect()
    )
    return learn_rules(
        {name: np.array([row[name] for row in rows]) for name in _RATIOS},
        np.array([row.label == 0 for row in rows], bool),
        np.array([row.weight for row in rows]),
        min_precision=min_precision,
    )


def assess_quality(
    text: Column | str,
    rules: Sequence[Rule],
    report: Collection[str] = REPORTED_STATISTICS,
) -> Column:
    """Return a struct of ``base_failed``, ``rule``, ``kept`` and text statistics.

    The statistics are those the rules require plus those in ``report``. A text fails the base rules
    if it has fewer than 10 words (including null and empty texts) or over 20% of its words are in
    repeated windows. ``rule`` is the first learned rule that rejects it, if any. ``kept`` is true
    if it passes both checks. Rows are evaluated independently, so duplicates get the same result.
    """
    used_features = {
        condition.feature for rule in rules for condition in rule.conditions
    }
    required_stats = {"n_words", "n_repeat_words", *report}.union(
        *(_RATIOS[name] for name in used_features)
    )

    def apply_rules(statistics: Column) -> Column:
        base_failed = _fails_base_rules(statistics)
        rule = first_matching_rule(rules, _build_features(statistics, used_features))
        with_reasons = statistics.withField("base_failed", base_failed).withField(
            "rule", rule
        )
        return with_reasons.withField("kept", ~base_failed & rule.isNull())

    return let(text_statistics(text, required_stats), apply_rules)


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass both the base rules and the learned rules, unchanged."""
    return docs.filter(assess_quality("text", rules, report=())["kept"])

"""Word, character and line statistics for a text column, computed per row without a shuffle."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from salestrata.llm.columns import (
    WORD_PATTERN,
    let,
    find_all_matches,
    null_to_empty,
    map_sliding_windows,
    shingles,
)

REPEAT_WINDOW = 5


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(items) - size(array_distinct(items))


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the ascending start positions of repeated windows, which sorting makes adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(item: Column, index: Column) -> Column:
            before, after = (
                get(sorted_windows, index + offset)["window"] for offset in (-1, 1)
            )
            return (item["window"] == before) | (item["window"] == after)

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    indexed = transform(
        windows, lambda x, i: struct(x.alias("window"), i.alias("start"))
    )
    return let(sort_array(indexed), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at these start positions, counting overlaps once."""
    word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(word_counts, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Most texts have none, so a cheap hash check runs first."""
    hashes = map_sliding_windows(
        transform(words, lambda word: xxhash64(word)), REPEAT_WINDOW, xxhash64
    )
    covered_count = let(
        _find_repeated_window_starts(shingles(words, REPEAT_WINDOW)),
        _count_covered_words,
    )
    return when(let(hashes, _count_duplicates) > 0, covered_count).otherwise(0)


def text_statistics(text: Column | str, only: Collection[str] | None = None) -> Column:
    """Return a struct of counts over the full text, optionally limited to the fields in ``only``.

    All counts are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words``, ``word_chars``: words are split on ASCII whitespace.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_capitals``, ``n_digits``: uppercase letters and ASCII digits.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words in repeated five-word windows, including the first occurrence.
    """
    lines = F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_stats(words: Column) -> Column:
        stats = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": size(find_all_matches(text, "[#*$%&|<>]")),
            "n_capitals": size(find_all_matches(text, r"\p{Lu}")),
            "n_digits": size(find_all_matches(text, "[0-9]")),
            "n_lines": size(lines),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        selected_names = [name for name in stats if only is None or name in only]
        return struct(
            *(stats[name].cast("long").alias(name) for name in selected_names)
        )

    return let(find_all_matches(text, WORD_PATTERN), build_stats)

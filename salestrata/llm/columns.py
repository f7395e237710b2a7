"""Shared column expressions for text processing. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def find_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all regex matches in order, or an empty array if the text is null."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` items.

    Returns an empty array if there are fewer than ``width`` items.
    """

    def map_windows(array: Column) -> Column:
        def combine_window(first: Column, index: Column) -> Column:
            return combine(
                first, *(get(array, index + offset) for offset in range(1, width))
            )

        return transform(
            F.slice(array, 1, greatest(size(array) - width + 1, lit(0))), combine_window
        )

    return let(items, map_windows)


def shingles(words: Column, width: int) -> Column:
    """Return all n-grams of ``width`` words as space-separated strings."""
    return map_sliding_windows(words, width, lambda *ngram: concat_ws(" ", *ngram))

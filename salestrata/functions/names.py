"""Parsing and normalization of person names and column names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    translate,
)

from salestrata.schemas import WORD_BOUNDARY_PATTERN


def first_name(name: Column) -> Column:
    """Return the text before the first space (U+0020), or the whole name if there is none."""
    return substring_index(name, " ", 1)


def last_name(name: Column) -> Column:
    """Return the text after the first space verbatim, or '' if the name is null or has no space."""
    return coalesce(get(split(name, " ", 2), 1), lit(""))


def token_count(name: Column) -> Column:
    """Return the number of spaces plus one, or null for a null name."""
    return regexp_count(name, lit(" ")) + 1


def _build_unaccent_map() -> dict[str, str]:
    """Map each accented lowercase Latin letter to its unaccented base letter."""
    letters = map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    return {
        letter: base
        for letter, base in bases.items()
        if letter.islower() and base != letter
    }


def name_words(name: Column) -> Column:
    """Tokenize a name into lowercase words without accents or punctuation, preserving order."""
    unaccent_map = _build_unaccent_map()
    unaccented = translate(
        lower(name), "".join(unaccent_map), "".join(unaccent_map.values())
    )
    normalized = regexp_replace(unaccented, "[\u0300-\u036f'\u2019]", "")
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def plain_column_name(header: Column) -> Column:
    """Lowercase a header and replace spaces with underscores (the silver naming convention)."""
    return translate(lower(header), " ", "_")


def snake_column_name(header: Column) -> Column:
    """Convert a header to strict ASCII snake_case, also splitting words at case changes."""
    return lower(btrim(regexp_replace(header, WORD_BOUNDARY_PATTERN, "_"), lit("_")))


def bare_column_name(header: Column) -> Column:
    """Reduce a header to lowercase ASCII letters and digits, so that formatting variants match."""
    return regexp_replace(lower(header), "[^a-z0-9]", "")

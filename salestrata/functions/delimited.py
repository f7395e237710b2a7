"""Parsing of CSV lines whose field count isn't known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_VALID_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
# Captures the content of a fully quoted field, or else everything up to the next comma.
_FIELD_AND_COMMA_PATTERN = rf'"?((?<="){_QUOTED_CONTENT_PATTERN}(?=")|(?<!")[^,]*+)"?,'


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces (U+0020)."""
    return ltrim(text) == ""


def strip_bom(line: Column) -> Column:
    """Remove a leading byte-order mark from the line."""
    return regexp_replace(line, "\\A\ufeff", "")


def has_sound_quoting(line: Column) -> Column:
    """Check that every field either has no quotes or is fully quoted with inner quotes doubled."""
    return ~line.contains('"') | line.rlike(_VALID_LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping trailing empty fields and leaving inner quotes escaped."""
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, ",", -1))


def field_at(line: Column, index: int) -> Column:
    """Return ``split_fields(line)[index]`` (0-based) without parsing the rest; '' if missing."""
    prefix_pattern = rf"\A(?>{_FIELD_AND_COMMA_PATTERN}){{{index + 1}}}"
    return regexp_extract(concat(line, lit(",")), prefix_pattern, 1)


def field_text(field: Column) -> Column:
    """Unescape the doubled quotes in a split field."""
    return replace(field, lit('""'), lit('"'))


def parse_field(field: Column) -> Column:
    """Return the unescaped text of a split field, or null if it is empty."""
    return when(field != "", field_text(field))

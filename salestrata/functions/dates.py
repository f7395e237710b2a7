"""Date parsing and calendar arithmetic independent of the session time zone."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    timestamp_seconds,
    trim,
    try_to_date,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

DAY_FIRST_FORMAT = "dd/MM/yyyy"
ACCEPTED_FORMATS = ("d/M/yyyy", "d.M.yyyy", "yyyy-MM-dd")

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Regex for each date format token, matching ASCII digits only.
_DATE_PART_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "d": "[0-9]{1,2}",
}
_DATE_PART_PATTERNS_NO_YEAR_ZERO = _DATE_PART_PATTERNS | {"yyyy": "(?!0000)[0-9]{4}"}


def validate_date_format(date_format: str) -> None:
    """Raise ValueError unless the format has only a numeric year, month, day and separators."""
    tokens = re.findall(r"y+|M+|d+|[A-Za-z]", date_format)
    if not set(tokens) <= set(_DATE_PART_PATTERNS) or sorted(
        token[0] for token in tokens
    ) != ["M", "d", "y"]:
        raise ValueError(
            f"date format {date_format!r} must have yyyy, M or MM, and d or dd"
        )


def _format_to_regex(date_format: str, token_patterns: Mapping[str, str]) -> str:
    validate_date_format(date_format)
    pattern = re.sub(
        r"y+|M+|d+", lambda match: token_patterns[match.group()], re.escape(date_format)
    )
    return rf"\A{pattern}\z"


def matches_date_format(text: Column, date_format: str = DAY_FIRST_FORMAT) -> Column:
    """Check that the text matches the format's pattern, without validating the date itself."""
    return text.rlike(_format_to_regex(date_format, _DATE_PART_PATTERNS))


def _parse_matching_date(text: Column, date_format: str) -> Column:
    """Parse text that is already known to match the format.

    Fixed-width parts are sliced as bytes and cast in ISO order, which is faster than a formatter.
    """
    format_bytes = date_format.encode()
    iso_tokens = (b"yyyy", b"MM", b"dd")
    if not all(token in format_bytes for token in iso_tokens):
        return try_to_date(text, date_format)
    text_bytes = text.cast("string").cast("binary")
    dash = lit(b"-")
    year, month, day = (
        text_bytes.substr(format_bytes.index(token) + 1, len(token))
        for token in iso_tokens
    )
    return concat(year, dash, month, dash, day).cast("string").try_cast("date")


def parse_date(text: Column, date_format: str = DAY_FIRST_FORMAT) -> Column:
    """Parse a date, returning null unless the entire text is a valid date in this exact format."""
    matches_format = text.rlike(
        _format_to_regex(date_format, _DATE_PART_PATTERNS_NO_YEAR_ZERO)
    )
    return when(matches_format, _parse_matching_date(text, date_format))


def recover_date(text: Column, formats: Sequence[str] = ACCEPTED_FORMATS) -> Column:
    """Trim the text and parse it with the first format that yields a valid date."""
    return coalesce(*[parse_date(trim(text), date_format) for date_format in formats])


def month_index(date: Column) -> Column:
    """Return the months since year 0, so that differences count calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_timestamp_at_hour(date: Column, hour: int) -> Column:
    """Return the timestamp for ``hour`` UTC on the given date."""
    return timestamp_seconds(
        unix_date(date).cast("long") * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR
    )


def first_epoch_day_at_or_after(instant: Column, hour: int) -> Column:
    """Return the first epoch day on which ``hour`` UTC is at or after ``instant``."""
    ceil_seconds = unix_seconds(instant) + (unix_micros(instant) % 1_000_000 != 0).cast(
        "long"
    )
    return ceil((ceil_seconds - hour * SECONDS_PER_HOUR) / SECONDS_PER_DAY)


def trailing_window_starts(end_date: Column) -> dict[str, Column]:
    """Return the start date of each trailing window that ends on ``end_date``.

    ``1m`` looks back 30 days; ``6m`` and ``12m`` use calendar months, clamped to month end.
    """
    return {
        "1m": date_sub(end_date, 30),
        "6m": add_months(end_date, -6),
        "12m": add_months(end_date, -12),
    }

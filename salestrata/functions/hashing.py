"""Row hashes of tracked columns, for systems that use hash-based change detection."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    sha2,
)


def _cast_to_strings(columns: Sequence[str]) -> list[Column]:
    return [col(name).cast("string") for name in columns]


def concat_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the non-null values joined by ``||``.

    A change can go undetected if a value moves into a previously null column or contains ``||``.
    """
    return sha2(concat_ws("||", *_cast_to_strings(columns)), 256)


def null_safe_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the length-prefixed values, so that only equal rows share a hash."""
    parts = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in _cast_to_strings(columns)
    ]
    return sha2(concat(*parts), 256)

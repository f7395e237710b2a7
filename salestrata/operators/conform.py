"""Conform raw rows: normalise column names, parse dates, and add audit and partition columns."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    when,
    year,
)

from salestrata.functions.dates import (
    ACCEPTED_FORMATS,
    DAY_FIRST_FORMAT,
    matches_date_format,
    parse_date,
    recover_date,
)
from salestrata.schemas import DATE_COLUMNS, NAMING_RULES

DATE_PARTITION_COLUMNS = {
    "partition_year": year,
    "partition_month": month,
    "partition_day": dayofmonth,
}
DAILY_PARTITIONING = tuple(DATE_PARTITION_COLUMNS)
MONTHLY_PARTITIONING = DAILY_PARTITIONING[:2]

INVALID_DATES = "unreadable_dates"


def normalize_column_names(bronze: DataFrame, naming_rule: str = "plain") -> DataFrame:
    """Rename all columns to snake case, raising ``ValueError`` if two names collide.

    If there is no ``source_file`` column, ``file_path`` is renamed to it, because downstream
    layers use ``file_path`` for their own location.
    """
    names = [NAMING_RULES[naming_rule](name) for name in bronze.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    if "source_file" not in names:
        names = ["source_file" if name == "file_path" else name for name in names]
    return bronze.toDF(*names)


def with_parsed_dates(
    lines: DataFrame, date_format: str = DAY_FIRST_FORMAT
) -> DataFrame:
    """Strictly parse the order and ship date columns, if present. Invalid values become null."""
    date_cols = [name for name in DATE_COLUMNS if name in lines.columns]
    return lines.withColumns(
        {name: parse_date(col(name), date_format) for name in date_cols}
    )


def with_audit_columns(df: DataFrame, table_path: str, run_at: datetime) -> DataFrame:
    """Add audit columns with the target table path and the run timestamp."""
    audit_cols = {"file_path": lit(table_path), "execution_datetime": lit(run_at)}
    return df.drop(*audit_cols).withColumns(audit_cols)


def with_partition_columns(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Derive the date partition columns listed in ``partition_by`` from the order date."""
    extractors = {
        name: extract
        for name, extract in DATE_PARTITION_COLUMNS.items()
        if name in partition_by
    }
    return df.withColumns(
        {name: extract("order_date") for name, extract in extractors.items()}
    )


def order_date_between(df: DataFrame, start: Column, end: Column) -> Column:
    """Build an inclusive order date range predicate that enables partition pruning."""
    partition_by = list(takewhile(df.columns.__contains__, DATE_PARTITION_COLUMNS))
    in_range = col("order_date").between(start, end)
    if not partition_by:
        return in_range
    bounds = [
        array(*[DATE_PARTITION_COLUMNS[name](day) for name in partition_by])
        for day in (start, end)
    ]
    return in_range & array(*partition_by).between(*bounds)


def _count_non_null_dates() -> Column:
    return sum(col(name).isNotNull().cast("int") for name in DATE_COLUMNS)


def conform(
    bronze: DataFrame,
    date_format: str = DAY_FIRST_FORMAT,
    naming_rule: str = "plain",
    string_cols: Sequence[str] = ("order_id",),
) -> DataFrame:
    """Return every bronze row with normalised column names, parsed dates and its invalid date count.

    ``string_cols`` are cast to string regardless of inferred type, as gold sales needs a string key.
    """
    casts = {name: col(name).cast("string") for name in string_cols}
    raw = normalize_column_names(bronze, naming_rule).withColumns(
        casts | {INVALID_DATES: _count_non_null_dates()}
    )
    parsed = with_parsed_dates(raw, date_format)
    return parsed.withColumn(
        INVALID_DATES, col(INVALID_DATES) - _count_non_null_dates()
    )


def unreadable_dates(
    bronze: DataFrame, date_format: str = DAY_FIRST_FORMAT
) -> DataFrame:
    """Return one row per unparseable date, with its raw value, source and failure reason."""
    id_cols = ["row_id", "order_id", "source_file"]
    dates = bronze.unpivot(id_cols, list(DATE_COLUMNS), "column_name", "raw_value")
    raw_value = col("raw_value")
    reason = when(
        matches_date_format(raw_value, date_format), "impossible_date"
    ).otherwise("wrong_format")
    invalid_dates = dates.filter(
        raw_value.isNotNull() & parse_date(raw_value, date_format).isNull()
    )
    return invalid_dates.withColumn("reason", reason)


def with_recovered_dates(
    lines: DataFrame,
    fallback_formats: Sequence[str] = ACCEPTED_FORMATS,
    date_format: str = DAY_FIRST_FORMAT,
) -> DataFrame:
    """Parse the date columns, trying the fallback formats when strict parsing fails.

    ``<column>_status`` records the outcome: missing, strict, recovered or unreadable.
    """
    for name in DATE_COLUMNS:
        raw_value = col(name)
        status = (
            when(raw_value.isNull(), "missing")
            .when(col("_strict").isNotNull(), "strict")
            .when(col("_day").isNotNull(), "recovered")
            .otherwise("unreadable")
        )
        lines = (
            lines.withColumn("_strict", parse_date(raw_value, date_format))
            .withColumn(
                "_day", coalesce("_strict", recover_date(raw_value, fallback_formats))
            )
            .withColumns({name: col("_day"), f"{name}_status": status})
            .drop("_strict", "_day")
        )
    return lines

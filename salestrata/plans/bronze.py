"""Full-refresh bronze loads of raw records with their source file and load timestamp."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    lit,
    struct,
    transform,
    when,
)

from salestrata.functions.delimited import parse_field
from salestrata.functions.names import bare_column_name
from salestrata.quality.landing import validate_records
from salestrata.schemas import LANDING_COLUMNS
from salestrata.session import session_settings
from salestrata.sources.archive import (
    summarize_csv_files,
    extract_csv_records,
    landing_field,
    with_fields,
)
from salestrata.sources.landing import (
    TEXT_SCAN_CONF,
    PARSE_ERROR_COLUMN,
    Landing,
    read_csv,
    read_json,
    cast_numeric_columns,
)
from salestrata.storage.table import Table
from salestrata.storage.workspace import materialize, materialize_with_stats

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
LINEAGE_COLUMNS = ("source_file", "execution_datetime")

# On wide schemas, whole-stage codegen produces a method too large for the JVM to JIT-compile.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class LoadResult(NamedTuple):
    """The number of rows a load read, wrote to bronze and quarantined."""

    rows_read: int
    rows_written: int
    rows_quarantined: int


def _store(
    table: Table, records: DataFrame, run_at: datetime, *, judged: bool = False
) -> LoadResult:
    timestamped = records.withColumn("execution_datetime", lit(run_at))
    if judged:
        edition = table.publish_setting_aside(
            timestamped, PARSE_ERROR_COLUMN, table.companion(QUARANTINE)
        )
    else:
        edition = table.publish(
            timestamped.withColumn("rows_read", lit(1)), tallies=["rows_read"]
        )
    counts = edition.counts
    result = LoadResult(
        counts["rows_read"], table.read().count(), counts.get("rows_set_aside", 0)
    )
    log.info("loaded %s: %s", table.location, result)
    return result


def load_bronze(landing: Landing, table: Table, run_at: datetime) -> LoadResult:
    """Overwrite bronze with the landing files, reading them once.

    CSV records are parsed permissively. Malformed JSON lines go to bronze's companion quarantine
    table. The written row count comes from Parquet footers, and the counts are also recorded with
    the table edition.
    """
    reader = read_json if landing.holds_json else read_csv
    with session_settings(table.spark, TEXT_SCAN_CONF):
        return _store(
            table, reader(table.spark, landing), run_at, judged=landing.holds_json
        )


def load_bronze_strict(
    archive: DataFrame, table: Table, run_at: datetime
) -> LoadResult:
    """Overwrite bronze with the archive's valid CSV records and quarantine the rest."""
    error_details = struct("file_name", "line_no", "reason", "line_text")
    records = validate_records(archive).select(
        *map(landing_field, LANDING_COLUMNS),
        col("file_name").alias("source_file"),
        when(col("reason").isNotNull(), error_details).alias(PARSE_ERROR_COLUMN),
    )
    return _store(table, cast_numeric_columns(records), run_at, judged=True)


def _collect_column_names(headers: DataFrame, max_columns: int) -> list[str]:
    names = (
        headers.select(explode("names").alias("name"))
        .filter(col("name") != "")
        .distinct()
    )
    name_rows = names.take(max_columns + 1)
    if len(name_rows) > max_columns:
        raise ValueError(
            f"over {max_columns} column names; do some files lack their header?"
        )
    return sorted(name for (name,) in name_rows)


def load_bronze_by_name(
    archive: DataFrame,
    table: Table,
    run_at: datetime,
    arrived_before: datetime | None = None,
    max_columns: int = 10_000,
) -> LoadResult:
    """Overwrite bronze's data and schema with the archive's CSV files, matching columns by name.

    The table gets one string column per distinct header name, ignoring case and punctuation. If a
    name is duplicated in a file, its first occurrence is used. ``arrived_before`` limits the load
    to files that arrived before that time. Names are collected to the driver, so the load fails
    before writing if there are more than ``max_columns``, which usually indicates missing headers.
    """
    files = summarize_csv_files(archive)
    if arrived_before:
        files = files.filter(col("arrived_at") < lit(arrived_before))
    normalized_names = transform("header", bare_column_name).alias("names")
    headers = materialize(files.select("file_name", "header_no", normalized_names))
    columns = _collect_column_names(headers, max_columns)
    # A column missing from a file gets index -1, for which F.get returns null.
    positions = array(
        *[array_position("names", name).cast("int") - 1 for name in columns]
    )
    layouts = headers.withColumn("positions", positions.cast("array<int>")).drop(
        "names"
    )
    fields = [
        parse_field(get("fields", col("positions")[i])) for i in range(len(columns))
    ]
    records = with_fields(
        extract_csv_records(archive, materialize_with_stats(layouts))
    ).select(*fields, "file_name")
    with session_settings(table.spark, _CODEGEN_LIMIT_CONF):
        return _store(table, records.toDF(*columns, "source_file"), run_at)

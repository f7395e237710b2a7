"""The landing archive: a table with one row per line of every uploaded file.

Unlike a folder of files, it has line numbers, so headers and single lines can be queried directly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    first,
    floor,
    get,
    octet_length,
    struct,
    transform,
    when,
)

from salestrata.functions.delimited import (
    field_text,
    parse_field,
    is_blank,
    split_fields,
    strip_bom,
)
from salestrata.functions.evaluation import prevent_filter_pushdown
from salestrata.operators.dedup import min_row_per_key
from salestrata.operators.skew import left_join_lookup
from salestrata.schemas import LANDING_COLUMNS
from salestrata.sources.landing import PARTS_FOLDER
from salestrata.storage.workspace import Measured

LINES_PER_PART = 100_000


def is_csv_line() -> Column:
    """Return whether a line is from a file whose name ends in ``.csv``."""
    return col("file_name").endswith(".csv")


def _filter_non_blank_csv_lines(archive: DataFrame) -> DataFrame:
    return archive.filter(is_csv_line() & ~is_blank(col("line_text")))


def summarize_csv_files(archive: DataFrame) -> DataFrame:
    """Return each CSV file's size, arrival time and header (its first non-blank line, if any).

    ``header_no`` is the header's line number and ``header`` holds its field names.
    """
    line_text = col("line_text")
    is_non_blank = ~is_blank(line_text)
    header = F.min(when(is_non_blank, struct("line_no", line_text)))["line_text"]
    files = archive.filter(is_csv_line()).groupBy("file_name")
    header_names = transform(split_fields(strip_bom(col("header"))), field_text)
    return files.agg(
        F.sum(octet_length(line_text) + 1).alias("size_bytes"),
        F.min("arrived_at").alias("arrived_at"),
        F.min(when(is_non_blank, col("line_no"))).alias("header_no"),
        header.alias("header"),
    ).withColumn("header", header_names)


def extract_csv_records(archive: DataFrame, headers: Measured) -> DataFrame:
    """Return the non-blank lines after each header, joined with the file metadata in ``headers``."""
    lines = _filter_non_blank_csv_lines(archive).select(
        "file_name", "line_no", "line_text"
    )
    return left_join_lookup(lines, headers, ["file_name"]).filter(
        col("line_no") > col("header_no")
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Split each record into a ``fields`` array column."""
    return records.withColumn(
        "fields", prevent_filter_pushdown(split_fields(col("line_text")))
    )


def landing_field(name: str) -> Column:
    """Return the value of a declared landing column, read from ``fields`` by position."""
    return parse_field(get("fields", LANDING_COLUMNS.index(name))).alias(name)


def _replicate_headers(lines: DataFrame, file_keys: list[str]) -> DataFrame:
    """Return a header row for every part of a CSV file that has records but no header."""
    first_lines = min_row_per_key(
        _filter_non_blank_csv_lines(lines),
        [*file_keys, "part"],
        ["line_no", "line_text"],
    )
    file_window = Window.partitionBy(*file_keys).orderBy("part")
    preceding_parts = file_window.rowsBetween(Window.unboundedPreceding, -1)
    header = first("line_text").over(preceding_parts).alias("line_text")
    return first_lines.select(*file_keys, "part", header).filter(
        col("line_text").isNotNull()
    )


def build_file_writer(
    archive: DataFrame,
    subfolders: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> DataFrameWriter:
    """Build a writer whose ``text`` method writes the archived lines back to files.

    Executors write each file in parts of bounded length, so a large file is never handled by a
    single task. Every part of a CSV file starts with that file's header. ``subfolders`` lists
    additional partition columns, which must be constant within a file.
    """
    file_keys = [*subfolders, "file_name"]
    partition_by = [*subfolders, PARTS_FOLDER, "part"]
    part = floor(col("line_no") / lines_per_part).alias("part")
    lines = archive.select(*file_keys, part, "line_no", "line_text")
    return (
        lines.unionByName(
            _replicate_headers(lines, file_keys), allowMissingColumns=True
        )
        .withColumnRenamed("file_name", PARTS_FOLDER)
        .repartition(*partition_by)
        .sortWithinPartitions(*partition_by, asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*partition_by)
    )


def restore_files(
    archive: DataFrame,
    folder: str,
    *,
    subfolders: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Append the archived files to a landing folder so that they can be reloaded."""
    build_file_writer(archive, subfolders, lines_per_part).mode("append").text(folder)

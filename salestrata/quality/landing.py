"""Data quality checks on the headers, types and records of archived landing files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    replace,
    size,
    when,
)

from salestrata.functions.dates import parse_date
from salestrata.functions.delimited import field_at, parse_field, has_sound_quoting
from salestrata.functions.evaluation import prevent_filter_pushdown
from salestrata.functions.inference import infer_type, try_parse_integer, type_rank
from salestrata.functions.names import plain_column_name, snake_column_name
from salestrata.operators.dedup import filter_non_null_keys
from salestrata.schemas import LANDING_COLUMNS, LANDING_HEADERS
from salestrata.sources.archive import (
    summarize_csv_files,
    extract_csv_records,
    landing_field,
    with_fields,
)
from salestrata.storage.workspace import materialize, materialize_with_stats

_STRICT_ROW_ID_PATTERN = r"\A-?[0-9]{1,18}\z"
_STRICT_AMOUNT_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def _explode_header_fields(archive: DataFrame, fields: Column) -> DataFrame:
    exploded = summarize_csv_files(archive).select(
        "file_name", posexplode(fields).alias("at", "field")
    )
    return exploded.select(
        "file_name", (col("at") + 1).alias("column_position"), "field"
    )


def detect_header_drift(
    archive: DataFrame, expected_headers: tuple[str, ...] = LANDING_HEADERS
) -> DataFrame:
    """Return each position where a file's header differs from the expected one, with the drift type."""
    header_pairs = arrays_zip(
        lit(list(expected_headers)).alias("declared_name"),
        col("header").alias("found_name"),
    )
    expected = col("declared_name")
    actual = col("found_name")

    def normalize(name: Column) -> Column:
        return replace(lower(name), lit(" "))

    drift = (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "added")
        .when(normalize(actual) == normalize(expected), "respelled")
        .when(actual.isin(*expected_headers), "moved")
        .otherwise("renamed")
    )
    return (
        _explode_header_fields(archive, header_pairs)
        .select("file_name", "column_position", "field.*")
        .filter(~actual.eqNullSafe(expected))
        .withColumn("drift", drift)
    )


def audit_header_names(archive: DataFrame) -> DataFrame:
    """Return the normalized column names for each header field and flag collisions within a file."""
    header = col("field")
    name_window = Window.partitionBy("file_name", "column_name")
    names = _explode_header_fields(archive, col("header")).select(
        "file_name",
        "column_position",
        header.alias("header_name"),
        plain_column_name(header).alias("column_name"),
        snake_column_name(header).alias("snake_name"),
    )
    return names.withColumn("collides", count("*").over(name_window) > 1)


def infer_types(archive: DataFrame) -> DataFrame:
    """Infer the first type that fits all values per header name, and count zero-padded values."""
    headers = materialize_with_stats(
        summarize_csv_files(archive).select("file_name", "header_no", "header")
    )
    value = col("value")
    values = (
        with_fields(extract_csv_records(archive, headers))
        .select(inline(arrays_zip("header", "fields")).alias("header_name", "field"))
        .select("header_name", parse_field(col("field")).alias("value"))
    )
    header_names = headers.rows.select(explode("header").alias("header_name"))
    is_zero_padded = value.startswith("0") & value.rlike(r"\A[0-9]{2,}+\z")
    return (
        values.unionByName(header_names, allowMissingColumns=True)
        .filter(col("header_name") != "")
        .withColumn("integer", try_parse_integer(value))
        .withColumn("type", type_rank(value, col("integer")))
        .groupBy("header_name")
        .agg(
            infer_type("type").alias("inferred_type"),
            count(value).alias("value_count"),
            count_if(is_zero_padded).alias("leading_zero_count"),
        )
    )


def validate_records(archive: DataFrame) -> DataFrame:
    """Return every CSV record with its strict-load rejection ``reason``, which is null if valid."""
    field_count_diff = size("fields") - col("width")
    reason = (
        when(~has_sound_quoting(col("line_text")), "broken_quoting")
        .when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(~landing_field("row_id").rlike(_STRICT_ROW_ID_PATTERN), "bad_row_id")
        .when(
            ~landing_field("sales_amount").rlike(_STRICT_AMOUNT_PATTERN), "bad_amount"
        )
    )
    headers = summarize_csv_files(archive).select(
        "file_name", "header_no", size("header").alias("width")
    )
    records = with_fields(extract_csv_records(archive, materialize_with_stats(headers)))
    return records.withColumn("reason", prevent_filter_pushdown(reason))


def build_file_manifest(archive: DataFrame) -> DataFrame:
    """Summarize each CSV file: size, arrival time, date range, and record and order counts.

    Orders shared with other files are counted as all orders minus those exclusive to the file,
    which avoids a join on ``order_id``.
    """
    files = materialize_with_stats(summarize_csv_files(archive).drop("header"))
    order_columns = ["order_id", "order_date"]
    line = col("line_text")
    orders = materialize(
        extract_csv_records(archive, files)
        .withColumns(
            {
                name: field_at(line, LANDING_COLUMNS.index(name))
                for name in order_columns
            }
        )
        .withColumns({name: parse_field(col(name)) for name in order_columns})
        .withColumn("day", parse_date(col("order_date")))
        .groupBy("file_name", "order_id")
        .agg(
            count("*").alias("records"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    exclusive_flags = (
        filter_non_null_keys(orders, "order_id")
        .groupBy("order_id")
        .agg(
            F.min("file_name").alias("file_name"), (count("*") == 1).alias("exclusive")
        )
        .drop("order_id")
    )
    return (
        files.rows.unionByName(orders, allowMissingColumns=True)
        .unionByName(exclusive_flags, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            F.max("arrived_at").alias("arrived_at"),
            coalesce(F.sum("records"), lit(0)).alias("record_count"),
            count("order_id").alias("order_count"),
            (count("order_id") - count_if("exclusive")).alias("shared_order_count"),
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
        )
    )

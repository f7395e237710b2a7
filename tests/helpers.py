"""Test helpers for building and comparing rows."""

import csv
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salestrata.schemas import LANDING_COLUMNS, LANDING_HEADERS
from salestrata.session import session_settings
from salestrata.sources.inputs import INPUT_SCHEMAS


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing fields with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_value(value):
    return f"{value + 0.0:.12g}" if isinstance(value, float) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames, Arrow tables or lists of tuples are equal, ignoring row order."""
    actual_counts, expected_counts = (
        Counter(
            tuple(map(_normalize_value, row))
            for row in (rows if isinstance(rows, list) else collect_tuples(rows))
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}\nlacking: {missing[:5]}"


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as a string; capturing ``explain`` output is not thread-safe."""
    with session_settings(
        rows.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return rows._jdf.queryExecution().simpleString()


def make_landing_record(order_id: str | None, **overrides: str) -> list[str | None]:
    """Return the fields of a synthetic order line in landing file column order."""
    defaults = {
        "order_date": "30/12/2023",
        "customer_id": "c",
        "customer_name": "Ada Brook",
    }
    return [
        (defaults | overrides | {"order_id": order_id}).get(name)
        for name in LANDING_COLUMNS
    ]


def write_landing_file(path: Path, records, header=LANDING_HEADERS) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *records])

"""Tests for bronze ingestion: record parsing, row counts and schema inference.

All input files, including the malformed ones, are synthetic.
"""

from datetime import date
from itertools import product

import pytest

from salestrata.jobs.defaults import RUN_AT
from salestrata.plans.bronze import (
    QUARANTINE,
    LoadResult,
    load_bronze,
    load_bronze_by_name,
    load_bronze_strict,
)
from salestrata.quality.gates import TooFewRowsError, make_row_count_gate
from salestrata.quality.landing import build_file_manifest
from salestrata.schemas import ARCHIVE_SCHEMA
from salestrata.session import session_settings
from salestrata.sources.archive import restore_files
from salestrata.sources.landing import Landing, read_csv
from salestrata.storage.table import Table
from tests.helpers import assert_same_rows, make_df, plan_of

LINES = ["", "Row ID,Order ID", "1,a", "\t", "  ", "\x1a", "Row ID,Order ID", "2,b"]


@pytest.fixture
def archive(spark):
    rows = [("a.csv", line_no, RUN_AT, text) for line_no, text in enumerate(LINES)]
    return make_df(spark, ARCHIVE_SCHEMA, rows)


@pytest.fixture
def bronze(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "bronze"))


def test_bronze_row_count_matches_manifest(archive, bronze, tmp_path):
    restore_files(archive, str(tmp_path / "landing"))
    assert load_bronze(
        Landing(str(tmp_path / "landing")), bronze, RUN_AT
    ) == LoadResult(5, 5, 0)
    assert_same_rows(build_file_manifest(archive).select("record_count"), [(5,)])


def test_strict_load_writes_or_quarantines_every_record(archive, bronze):
    assert load_bronze_strict(archive, bronze, RUN_AT) == LoadResult(5, 2, 3)
    assert_same_rows(
        bronze.companion(QUARANTINE).read().select("line_no"), [(3,), (5,), (6,)]
    )


def test_read_csv_scans_once_in_splits_and_drops_only_headers(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{n},{name}\n" for n in range(3000)))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "9k",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(
        spark, split_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        df = read_csv(spark, Landing(str(tmp_path))).select("row_id", "order_id")
        assert_same_rows(df, list(product(range(1, 3000), ["a.csv", "b.csv"])))
        assert df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert plan_of(df).count("FileScan") == 1 and "Exchange" not in plan_of(df)


def test_read_csv_infers_names_from_first_header_and_types_from_all_files(
    spark, tmp_path
):
    contents = {
        "day 1/a 100%.csv": "\n",
        "day 1/b.csv": '\ufeffCode,Late Text,Due,Gift,"No, value"\n007,1,2024-02-29,TRUE\n',
        "day 2/b.csv": 'x,y\n3000000000,"open, to the end\n-1,in"side,,false,,surplus\n',
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    df = read_csv(
        spark, Landing(str(tmp_path), "*/*.csv", infer_schema=True, full_paths=True)
    )
    expected_types = {
        "Code": "bigint",
        "Late Text": "string",
        "Due": "date",
        "Gift": "boolean",
    }
    assert df.dtypes[:5] == [*expected_types.items(), ("No, value", "string")]
    first_path, second_path = (f"file:{tmp_path}/day {day}/b.csv" for day in (1, 2))
    expected = [
        (7, "1", date(2024, 2, 29), True, None, "b.csv", first_path),
        (3_000_000_000, "open, to the end", None, None, None, "b.csv", second_path),
        (-1, 'in"side', None, False, None, "b.csv", second_path),
    ]
    assert_same_rows(df, expected)


def test_rejected_json_load_leaves_quarantine_unchanged(spark, bronze, tmp_path):
    landing = Landing(str(tmp_path), "*.json")
    (tmp_path / "a.json").write_text('{"Row ID": 1}\n{"Row ID": "wrong type"}\n')
    assert load_bronze(landing, bronze, RUN_AT) == LoadResult(2, 2, 0)
    (tmp_path / "a.json").write_text('{"Row ID": 01}\n{"City": "a"}],"other":[{}\n')
    gated_table = Table(
        spark, bronze.location, gates=[make_row_count_gate(bronze, 0.2)]
    )
    with pytest.raises(TooFewRowsError, match="from 2 to 0"):
        load_bronze(landing, gated_table, RUN_AT)
    assert bronze.companion(QUARANTINE).read().isEmpty()


def test_load_by_name_raises_when_max_columns_is_exceeded(archive, bronze):
    with pytest.raises(ValueError, match="over 1 column names"):
        load_bronze_by_name(archive, bronze, RUN_AT, max_columns=1)

"""Tests that task count, not task size, grows with the input, regardless of shuffle partitions."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from salestrata.jobs.defaults import OPEN_END
from salestrata.operators.repair import compact_history
from salestrata.operators.timeline import Timeline
from salestrata.quality.history import audit_history
from salestrata.quality.storage import build_compaction_report
from salestrata.session import session_settings
from salestrata.storage.table import Table
from salestrata.storage.workspace import materialize
from tests.helpers import assert_same_rows, plan_of, collect_tuples

NUM_ROWS = 600_000
MAX_ROWS_PER_TASK = 250_000


@pytest.fixture(autouse=True)
def one_partition(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


@pytest.fixture
def history(spark):
    """Return a history where each order has three contiguous closed versions with equal values."""
    versions_df = spark.range(NUM_ROWS).selectExpr(
        "string(id div 3) AS order_id",
        "date'2019-01-01' AS order_date",
        "date'2019-01-02' AS ship_date",
        "'post' AS ship_mode",
        "'Oslo' AS city",
        "false AS is_current",
        "timestamp_seconds(id) AS start_date",
        "timestamp_seconds(id + 1) AS end_date",
    )
    # Materialize, or Spark optimizes constant columns out of keys and plans different shuffles.
    return materialize(versions_df)


def sum_by_partition(df, value_col) -> list[int]:
    return [
        total
        for _, total in collect_tuples(
            df.groupBy(spark_partition_id()).agg(F.sum(value_col))
        )
    ]


def test_audit_history_limits_task_size(history):
    version_counts = sum_by_partition(audit_history(history, OPEN_END), "version_count")
    assert sum(version_counts) == NUM_ROWS and max(version_counts) <= MAX_ROWS_PER_TASK


def test_audit_history_limits_task_size_with_hot_key(history):
    skewed_order_id = when(col("order_id").endswith("0"), "0").otherwise(
        col("order_id")
    )
    audit_df = audit_history(history.withColumn("order_id", skewed_order_id), OPEN_END)
    version_counts = sum_by_partition(audit_df, "version_count")
    assert sum(version_counts) == NUM_ROWS and max(version_counts) <= MAX_ROWS_PER_TASK


def test_timeline_limits_task_size_with_hot_key(spark):
    row_id = col("id")
    df = spark.range(NUM_ROWS).withColumn(
        "key", when(row_id % 10 == 0, -1).otherwise(row_id % 1000)
    )
    timeline = Timeline.of(df, ["key"])
    windowed_df = timeline.with_previous(df, ["id"])
    non_null_counts = sum_by_partition(
        windowed_df, col("previous").isNotNull().cast("int")
    )
    assert timeline.hot is not None
    assert (
        sum(non_null_counts) == NUM_ROWS - 901
        and max(non_null_counts) <= MAX_ROWS_PER_TASK
    )


def test_compact_history_limits_task_size(history):
    compacted_df = compact_history(history).filter(col("merged_count") == 3)
    version_counts = sum_by_partition(compacted_df, "merged_count")
    assert sum(version_counts) == NUM_ROWS and max(version_counts) <= MAX_ROWS_PER_TASK


def capture_writes(monkeypatch, describe_fn) -> list:
    """Patch the Parquet writer and return a list that collects ``describe_fn(df)`` on each write."""
    captured = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        captured.append(describe_fn(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return captured


def test_compaction_uses_one_task_per_file_without_sorting(
    spark, tmp_path, monkeypatch
):
    df = spark.range(240).selectExpr("id", "nullifzero(int(id % 24)) AS shelf")
    table = Table(spark, str(tmp_path / "table"), ["shelf"])
    table.publish(df)

    def describe_write(written_df):
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        return sum_by_partition(written_df, lit(1)), max_writers > 1

    writes = capture_writes(monkeypatch, describe_write)
    table.compact()
    assert writes == [([10] * 24, True)]
    assert_same_rows(table.read(), df)


def test_compaction_report_counts_distinct_ids_in_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    id_exprs = [
        "nullifzero(id % 1000) AS row_id",
        "string(nullifzero(id % 10)) AS order_id",
    ]
    table = Table(spark, str(tmp_path / "table"), ["shelf"])
    table.publish(
        spark.range(1_200_000).selectExpr(*id_exprs, "nullifzero(int(id % 2)) AS shelf")
    )
    plans = capture_writes(monkeypatch, plan_of)
    report_df = build_compaction_report(table, table.data_files())
    id_shuffle_pattern = r"hashpartitioning\([^)]*(?:row|order)_id[^)]*, (\d+)\)"
    assert set(
        re.findall(id_shuffle_pattern, "".join([*plans, plan_of(report_df)]))
    ) == {"2"}
    counts_df = report_df.select("shelf", "line_count", "row_id_count", "order_count")
    assert_same_rows(counts_df, [(None, 600_000, 499, 4), (1, 600_000, 500, 5)])

"""Tests that table commits are atomic and intermediate files are accessible to executors."""

import json
from dataclasses import asdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, repeat, when
from pyspark.sql.types import StructType

from salestrata.quality.gates import QualityGateError, make_row_count_gate
from salestrata.session import broadcast_limit, session_settings
from salestrata.storage import files
from salestrata.storage.catalog import register
from salestrata.storage.table import ConcurrentWriteError, Table
from salestrata.storage.workspace import (
    materialize,
    materialize_with_stats,
    get_shared_folder,
)
from tests.helpers import assert_same_rows, make_df

SCHEMA = "id int, shelf string"
INITIAL_ROWS = [(1, "a"), (2, "b/c"), (3, None)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), ["shelf"])
    table.publish(make_df(spark, SCHEMA, INITIAL_ROWS))
    return table


def read_committed(table: Table):
    return Table(table.spark, table.location).read()


def test_table_can_be_overwritten_from_its_own_rows(table):
    original_df = table.read()
    snapshot = table.publish(table.read().withColumn("id", col("id") * 10))
    assert (snapshot.number, snapshot.rows_written) == (2, 3)
    assert_same_rows(read_committed(table), [(10, "a"), (20, "b/c"), (30, None)])
    assert_same_rows(original_df, INITIAL_ROWS)


def test_failed_write_raises_and_leaves_table_unchanged(table):
    failing_col = when(col("id") == 3, raise_error("disk on fire")).otherwise(col("id"))
    with pytest.raises(Exception, match="disk on fire"):
        table.publish(table.read().withColumn("id", failing_col))
    assert_same_rows(read_committed(table), INITIAL_ROWS)


def test_rejected_files_are_invisible_to_readers_and_listed_as_unused(spark, table):
    gated_table = Table(spark, table.location, gates=[make_row_count_gate(table, 0.5)])
    with pytest.raises(QualityGateError, match="from 3 to 1 rows"):
        gated_table.publish(make_df(spark, SCHEMA, INITIAL_ROWS[:1]))
    assert_same_rows(read_committed(table), INITIAL_ROWS)
    assert len(table.unused_paths(keep=1)) == 1
    assert gated_table.publish(make_df(spark, SCHEMA, INITIAL_ROWS[:2])).number == 2


def test_stale_writer_raises_concurrent_write_error(spark, table):
    stale_writer = Table(spark, table.location)
    table.publish(make_df(spark, SCHEMA, [(4, "a")]))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.publish(make_df(spark, SCHEMA, [(5, "a")]))
    assert_same_rows(read_committed(table), [(4, "a")])


@pytest.mark.parametrize("shelf", ["a", "b/c", None])
def test_replace_partitions_preserves_files_of_other_partitions(spark, table, shelf):
    initial_snapshot = table.current
    files_before = set(table.read().inputFiles())
    table.replace_partitions(make_df(spark, SCHEMA, [(9, shelf)]), [(shelf,)])
    unchanged_rows = [row for row in INITIAL_ROWS if row[1] != shelf]
    assert_same_rows(table.read(), [*unchanged_rows, (9, shelf)])
    assert len(files_before & set(table.read().inputFiles())) == len(unchanged_rows)
    added_df, removed_df = table.changes_since(initial_snapshot)
    assert_same_rows(added_df, [(9, shelf)])
    assert_same_rows(removed_df, [row for row in INITIAL_ROWS if row[1] == shelf])


def test_append_is_idempotent_per_label(spark, table):
    for label in ["batch 1", "batch 1", "batch 2", "batch 1"]:
        Table(spark, table.location, ["shelf"], label=label).append(
            make_df(spark, SCHEMA, INITIAL_ROWS[:1])
        )
    appended_table = Table(spark, table.location, ["shelf"])
    assert_same_rows(appended_table.read(), INITIAL_ROWS + INITIAL_ROWS[:1] * 2)
    assert len(appended_table.compact().folders) == 1
    assert_same_rows(appended_table.read(), INITIAL_ROWS + INITIAL_ROWS[:1] * 2)


def test_compaction_preserves_partitioning_and_splits_only_large_partitions(
    spark, table
):
    table.append(
        spark.range(9000).selectExpr("hash(id) AS id", "string(NULL) AS shelf")
    )
    original_df = table.read()
    Table(spark, table.location).compact(file_bytes=8000)
    compacted_table = Table(spark, table.location, ["shelf"])
    assert_same_rows(compacted_table.read(), original_df)
    files_by_shelf = dict(
        compacted_table.data_files().groupBy("shelf").count().collect()
    )
    assert files_by_shelf.pop(None) in (2, 3, 4) and files_by_shelf == {
        "a": 1,
        "b/c": 1,
    }
    assert (
        compacted_table.append(make_df(spark, SCHEMA, INITIAL_ROWS)).rows_written == 3
    )


def test_replaced_partitions_are_listed_as_unused(spark, table):
    table.replace_partitions(make_df(spark, SCHEMA, [(9, "a")]), [("a",), (None,)])
    assert_same_rows(spark.read.parquet(*table.unused_paths(keep=1)), [(1,), (3,)])
    assert_same_rows(spark.read.parquet(*table.current_paths()), [(2,), (9,)])
    assert table.unused_paths(keep=2) == []


def test_filesystem_calls_per_append_do_not_grow_with_commit_count(
    spark, tmp_path, monkeypatch
):
    original_locate = files._locate
    calls = []
    call_counts = []
    folder_counts = []
    monkeypatch.setattr(
        files, "_locate", lambda *args: calls.append(args) or original_locate(*args)
    )
    batch_df = make_df(spark, SCHEMA, INITIAL_ROWS[:1])
    for _ in range(205):
        calls.clear()
        table = Table(spark, str(tmp_path / "stream"), ["shelf"])
        table.read_as(batch_df.schema, [("a",)])
        folder_counts.append(len(table.append(batch_df).folders))
        call_counts.append(len(calls))
    assert (
        call_counts[-1] == call_counts[4] and max(call_counts[4:]) <= call_counts[4] + 2
    )
    assert max(folder_counts) < 20 and table.read().count() == 205


def test_reads_legacy_commit_metadata_written_by_another_process(spark, table):
    metadata = asdict(table.current) | {"number": 2, "folders": table.current.folders}
    del metadata["writes"]
    files.create_text(
        spark, f"{table.location}/_editions/{2:010d}.json", json.dumps(metadata)
    )
    legacy_table = Table(spark, table.location, ["shelf"])
    assert (
        legacy_table.replace_partitions(make_df(spark, SCHEMA, []), [("a",)]).number
        == 3
    )
    assert_same_rows(legacy_table.read(), INITIAL_ROWS[1:])


def test_rollback_restores_rows_and_schema(spark, table):
    Table(spark, table.location).publish(make_df(spark, "other double", [(0.5,)]))
    assert read_committed(table).columns == ["other"]
    Table(spark, table.location).restore(1)
    assert_same_rows(read_committed(table), INITIAL_ROWS)
    assert table.unused_paths(keep=2) == []
    with pytest.raises(FileNotFoundError, match="no edition 7"):
        table.restore(7)


def test_missing_table_reads_as_empty_but_plain_parquet_directory_raises(
    spark, tmp_path
):
    schema = StructType.fromDDL(SCHEMA)
    empty_df = Table(spark, str(tmp_path / "absent")).read_as(schema)
    assert empty_df.schema == schema and empty_df.isEmpty()
    make_df(spark, SCHEMA, INITIAL_ROWS).write.parquet(str(tmp_path / "foreign"))
    with pytest.raises(FileExistsError, match="not published as a table"):
        Table(spark, str(tmp_path / "foreign"))


def test_register_points_catalog_entry_at_current_snapshot(spark, table):
    register(table, "01_stock.shelves")
    assert_same_rows(spark.table("`01_stock`.shelves"), INITIAL_ROWS)
    table.publish(make_df(spark, SCHEMA, [(4, "z")]))
    register(table, "01_stock.shelves")
    assert_same_rows(spark.table("`01_stock`.shelves"), [(4, "z")])
    assert_same_rows(table.read(table.edition(1)), INITIAL_ROWS)
    table.publish(make_df(spark, SCHEMA, []))
    register(table, "01_stock.shelves")
    assert spark.table("`01_stock`.shelves").isEmpty()
    table_names = [entry.name for entry in spark.catalog.listTables("`01_stock`")]
    assert table_names == ["shelves", "shelves__a", "shelves__b"]


def test_catalog_entry_stays_readable_during_update(spark, table, monkeypatch):
    register(table, "stock.always")
    table.publish(make_df(spark, SCHEMA, INITIAL_ROWS[:1]))
    original_sql, row_counts = spark.sql, []

    def sql_spy(statement: str):
        result = original_sql(statement)
        row_counts.append(spark.table("stock.always").count())
        return result

    monkeypatch.setattr(spark, "sql", sql_spy)
    register(table, "stock.always")
    assert set(row_counts[:-1]) == {3} and row_counts[-1] == 1


def test_register_supports_multiple_writes_unless_they_share_a_partition(spark, table):
    table.replace_partitions(make_df(spark, SCHEMA, [(9, "it's")]), [("a",)])
    register(table, "spark_catalog.stock.mended")
    assert_same_rows(spark.table("stock.mended"), [(9, "it's"), *INITIAL_ROWS[1:]])
    table.append(make_df(spark, SCHEMA, [(10, None)]))
    with pytest.raises(ValueError, match="compact"):
        register(table, "stock.mended")


def test_partition_filter_accepts_booleans_and_rejects_floats(spark, tmp_path):
    flags_table = Table(spark, str(tmp_path / "flags"), ["odd"])
    flags_table.publish(make_df(spark, "id int, odd boolean", [(1, True), (2, False)]))
    assert_same_rows(
        flags_table.read_as(flags_table.current.schema, [(False,)]), [(2, False)]
    )
    with pytest.raises(TypeError):
        flags_table.read_as(flags_table.current.schema, [(0.5,)])


def test_register_does_not_overwrite_managed_table(spark, table):
    spark.range(2).write.saveAsTable("default.someone_elses")
    with pytest.raises(ValueError, match="is taken"):
        register(table, "default.someone_elses")
    assert spark.table("default.someone_elses").count() == 2


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.txt")
    files.create_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "première"


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    paths = materialize(spark.range(5)).inputFiles()
    assert paths and all(path.startswith(checkpoint_uri) for path in paths)


def test_shared_folder_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_fits_broadcast_uses_uncompressed_size(spark):
    compressible_df = spark.range(100).select(repeat(lit("x"), 1000).alias("text"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50kb"}):
        assert broadcast_limit(spark) == 50 * 1024
        assert not materialize_with_stats(compressible_df).fits_broadcast
        assert materialize_with_stats(spark.range(100)).fits_broadcast
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None

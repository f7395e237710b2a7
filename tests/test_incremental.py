"""Test that upserts and streams produce the same tables regardless of ordering, batching and restarts."""

import os
import random
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from salestrata.jobs.defaults import NEXT_WEEK_RUN_AT, RUN_AT
from salestrata.operators.activity import line_activity
from salestrata.operators.conform import (
    MONTHLY_PARTITIONING,
    with_partition_columns,
    with_parsed_dates,
)
from salestrata.operators.dedup import get_latest_updates
from salestrata.plans.gold_customer import refresh_activity
from salestrata.plans.gold_sales import merge_gold_sales, upsert_gold_sales
from salestrata.plans.upsert import REJECTS, upsert_latest
from salestrata.schemas import (
    ARCHIVE_SCHEMA,
    BRONZE_SCHEMA,
    EXTRACT_SCHEMA,
    UPDATE_SCHEMA,
)
from salestrata.session import session_settings
from salestrata.sources.archive import restore_files
from salestrata.sources.landing import Landing, read_csv, stream_csv
from salestrata.storage import files
from salestrata.storage.table import Table
from salestrata.streaming.batches import run_available_now
from salestrata.streaming.bronze import append_to_bronze, read_streamed_bronze
from salestrata.streaming.gold import keep_customer_activity, keep_sales_history
from salestrata.streaming.replay import replay_rows
from salestrata.streaming.updates import (
    CURRENT_ORDER_COLUMNS,
    aggregate_hourly_counts,
    keep_change_table,
    keep_current_orders,
    keep_hourly_counts,
)
from tests.awkward import EdgeCaseGenerator
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_landing_record,
    collect_tuples,
    utc,
    write_landing_file,
)


def line(
    row_id: int | None, order_date: str | None, customer_id: str = "c", **overrides
) -> dict:
    ids = {"row_id": row_id, "order_id": f"o{row_id}", "customer_id": customer_id}
    return ids | {"order_date": order_date} | overrides


def make_update(update_id: int, hour: int, new_line: dict) -> dict:
    return new_line | {"update_id": update_id, "changed_at": utc(2019, 9, 2, hour)}


def make_typed_df(spark, schema, rows):
    return with_parsed_dates(make_df(spark, schema, rows))


@pytest.fixture
def silver(spark, tmp_path) -> Table:
    lines = [
        line(1, "10/01/2019"),
        line(2, "10/02/2019", "leaves"),
        line(2, "11/02/2019", "leaves"),
        line(3, "31/08/2019"),
    ]
    table = Table(spark, str(tmp_path / "silver"), MONTHLY_PARTITIONING)
    table.publish(
        with_partition_columns(
            make_typed_df(spark, BRONZE_SCHEMA, lines), MONTHLY_PARTITIONING
        )
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, silver):
    files_before = set(silver.read().inputFiles())
    updates = [
        make_update(1, 9, line(2, "10/03/2019")),
        make_update(2, 9, line(None, None)),
    ]
    upsert_latest(make_typed_df(spark, UPDATE_SCHEMA, updates), silver, "row_id")
    expected = [(1, 1, None), (2, 3, 1), (3, 8, None)]
    assert_same_rows(
        silver.read().select("row_id", "partition_month", "update_id"), expected
    )
    assert len(files_before & set(silver.read().inputFiles())) == 2
    assert_same_rows(silver.companion(REJECTS).read().select("update_id"), [(2,)])


def test_upsert_ignores_duplicate_and_stale_updates(spark, silver):
    newer = make_update(1, 9, line(2, "10/03/2019"))
    older = make_update(2, 8, line(2, "10/04/2019"))
    edition = upsert_latest(
        make_typed_df(spark, UPDATE_SCHEMA, [newer]), silver, "row_id"
    )
    assert (
        upsert_latest(
            make_typed_df(spark, UPDATE_SCHEMA, [older, newer]), silver, "row_id"
        )
        == edition
    )


def test_activity_refresh_matches_rebuild_as_max_date_moves_forward_and_back(
    spark, silver, tmp_path
):
    location = str(tmp_path / "activity")
    refresh_activity(silver, location)
    batches = [
        [line(4, "15/01/2020", "new"), line(2, None)],
        [line(4, None), line(3, "05/01/2019")],
    ]
    for hour, lines in enumerate(batches):
        updates = [
            make_update(update_id, hour, new_line)
            for update_id, new_line in enumerate(lines)
        ]
        upsert_latest(make_typed_df(spark, UPDATE_SCHEMA, updates), silver, "row_id")
        rebuilt_df = line_activity(silver.read())
        refreshed_table = refresh_activity(silver, location)
        assert_same_rows(refreshed_table.read().select(rebuilt_df.columns), rebuilt_df)
    assert refresh_activity(silver, location).current == refreshed_table.current


def test_updated_orders_are_versioned_once_even_if_partition_changes(
    spark, silver, tmp_path
):
    gold = Table(spark, str(tmp_path / "gold"), MONTHLY_PARTITIONING)
    merge_gold_sales(silver.read(), gold, RUN_AT)
    files_before = set(gold.read().inputFiles())
    updates_df = make_typed_df(
        spark, UPDATE_SCHEMA, [make_update(1, 9, line(2, "10/03/2019", city="Dale"))]
    )
    for run_at in (NEXT_WEEK_RUN_AT, utc(2019, 9, 9)):
        upsert_gold_sales(updates_df, gold, run_at)
    expected = [("o1", True, 1), ("o2", False, 2), ("o2", True, 3), ("o3", True, 8)]
    assert_same_rows(
        gold.read().select("order_id", "is_current", "partition_month"), expected
    )
    assert len(files_before & set(gold.read().inputFiles())) == 2


def test_update_to_untracked_columns_rewrites_no_partitions(spark, silver, tmp_path):
    gold = Table(spark, str(tmp_path / "gold"), MONTHLY_PARTITIONING)
    initial_edition = merge_gold_sales(silver.read(), gold, RUN_AT)
    updates_df = make_typed_df(
        spark,
        UPDATE_SCHEMA,
        [make_update(1, 9, line(2, "10/03/2019", "other customer"))],
    )
    assert (
        upsert_gold_sales(updates_df, gold, NEXT_WEEK_RUN_AT).leaves
        == initial_edition.leaves
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_upsert_matches_keys_stored_as_narrower_type(spark, tmp_path, broadcast_limit):
    table = Table(spark, str(tmp_path / "inferred"), MONTHLY_PARTITIONING)
    existing_rows = [(1, date(2019, 1, 1))] * 2000 + [
        (2, date(2019, 1, 1)),
        (3, date(2019, 5, 1)),
    ]
    table.publish(
        with_partition_columns(
            make_df(spark, "row_id int, order_date date", existing_rows),
            MONTHLY_PARTITIONING,
        )
    )
    updates = [
        make_update(7, 9, line(1, "10/01/2019")),
        make_update(8, 9, line(2**40, None)),
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        upsert_latest(make_typed_df(spark, UPDATE_SCHEMA, updates), table, "row_id")
    expected = [(1, 7), (2, None), (3, None), (2**40, 8)]
    assert_same_rows(table.read().select("row_id", "update_id"), expected)


def run_with_crash(
    spark, monkeypatch, base_dir, schema, batches, build_writer
) -> Table:
    """Stream the batches, crashing the last one after its first table commit and then resuming it."""
    input_dir = str(base_dir / "inbox")
    location = str(base_dir / "table")
    original_create_text = files.create_text

    def publish_and_crash(*args):
        original_create_text(*args)
        raise OSError("power cut")

    def run_stream() -> None:
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        run_available_now(
            build_writer(stream_df, location), str(base_dir / "checkpoint")
        )

    for rows in batches:
        make_df(spark, schema, rows).write.mode("append").parquet(input_dir)
        if rows is batches[-1]:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(files, "create_text", publish_and_crash)
                run_stream()
        run_stream()
    return Table(spark, location)


def distinct_messages(updates):
    return updates.dropDuplicates(["update_id"])


@pytest.mark.parametrize(
    ("keep", "all_at_once"),
    [
        (keep_change_table, distinct_messages),
        (
            keep_hourly_counts,
            lambda updates: aggregate_hourly_counts(distinct_messages(updates)),
        ),
        (
            keep_current_orders,
            lambda df: get_latest_updates(
                df.select(*CURRENT_ORDER_COLUMNS), "order_id"
            ),
        ),
        (keep_customer_activity, line_activity),
    ],
)
def test_stream_recovers_from_mid_batch_crash(
    spark, monkeypatch, tmp_path, keep, all_at_once
):
    messages = EdgeCaseGenerator(seed=2, size=300).updates()
    batches = [messages[:200], messages[150:]]
    table = run_with_crash(spark, monkeypatch, tmp_path, UPDATE_SCHEMA, batches, keep)
    expected_df = all_at_once(
        make_typed_df(spark, UPDATE_SCHEMA, batches[0] + batches[1])
    )
    assert_same_rows(table.read().select(expected_df.columns), expected_df)


def test_redelivered_export_adds_no_versions(spark, monkeypatch, tmp_path):
    monday = {"extract_date": date(2024, 1, 1), "order_id": "o", "city": "Alby"}
    tuesday = {"extract_date": date(2024, 1, 2), "order_id": "o", "city": "Dale"}
    batches = [[monday], [monday], [monday, tuesday]]
    gold = run_with_crash(
        spark, monkeypatch, tmp_path, EXTRACT_SCHEMA, batches, keep_sales_history
    )
    assert_same_rows(
        gold.read().select("city", "is_current"), [("Alby", False), ("Dale", True)]
    )


def make_extract_record(day: int, order_id: str, city: str) -> dict:
    return {"extract_date": date(2024, 1, day), "order_id": order_id, "city": city}


def test_export_split_across_batches_matches_single_batch_merge(
    spark, monkeypatch, tmp_path
):
    batches = [
        [make_extract_record(1, "o", "Alby")],
        [make_extract_record(1, "p", "Cove"), make_extract_record(2, "o", "Dale")],
        [make_extract_record(2, "o", "Alby"), make_extract_record(2, "p", "Dale")],
    ]
    gold = run_with_crash(
        spark, monkeypatch, tmp_path, EXTRACT_SCHEMA, batches, keep_sales_history
    )
    monday = utc(2024, 1, 1, 7)
    tuesday = utc(2024, 1, 2, 7)
    expected = [
        ("o", "Alby", True, monday),
        ("p", "Cove", False, monday),
        ("p", "Dale", True, tuesday),
    ]
    assert_same_rows(
        gold.read().select("order_id", "city", "is_current", "start_date"), expected
    )


def test_late_arriving_export_fails_stream(spark, monkeypatch, tmp_path):
    batches = [
        [make_extract_record(2, "o", "Alby")],
        [make_extract_record(1, "p", "Cove")],
    ]
    with pytest.raises(
        StreamingQueryException, match="1 rows of 2024-01-01 came after"
    ):
        run_with_crash(
            spark, monkeypatch, tmp_path, EXTRACT_SCHEMA, batches, keep_sales_history
        )


def test_new_checkpoint_does_not_silently_skip_batches(spark, monkeypatch, tmp_path):
    batches = [[make_update(i, 9, line(i, None))] for i in (1, 2)]
    table = run_with_crash(
        spark, monkeypatch, tmp_path, UPDATE_SCHEMA, batches, keep_change_table
    )
    stream_df = spark.readStream.schema(UPDATE_SCHEMA).parquet(str(tmp_path / "inbox"))
    with pytest.raises(StreamingQueryException, match="holds a later run"):
        run_available_now(
            keep_change_table(stream_df, table.location),
            str(tmp_path / "other checkpoint"),
        )


def test_replay_preserves_micro_batches_despite_outliers_and_duplicates(spark):
    positions = [None, 1, 2, *[3] * 50, 4, 5, 10**12]
    batches = []

    def collect_batches(stream_df):
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_tuples(batch_df))
        )

    replay_rows(
        make_df(spark, "at long", [(pos,) for pos in positions]),
        col("at"),
        collect_batches,
    )
    assert [{pos for (pos,) in batch} for batch in batches] == [
        {None, 1, 2},
        {3, 4},
        {5, 10**12},
    ]
    assert sum(map(len, batches)) == len(positions)

    batches.clear()
    replay_rows(make_df(spark, "at long", [(1,)] * 90), col("at"), collect_batches)
    assert len(batches) == 3 and sum(map(len, batches)) == 90


def test_each_landing_file_is_appended_once_regardless_of_age(spark, tmp_path):
    landing = Landing(str(tmp_path / "landing"))
    bronze_path = str(tmp_path / "bronze")
    for name in ["first 1%.csv", "again.csv", "ignored.csv.bak"]:
        write_landing_file(tmp_path / "landing" / name, [make_landing_record("o")])
        if name == "again.csv":
            os.utime(tmp_path / "landing" / name, (0, time.time() - 400 * 86_400))
        run_available_now(
            append_to_bronze(stream_csv(spark, landing), bronze_path),
            str(tmp_path / "checkpoint"),
        )
    bronze_df = read_streamed_bronze(spark, bronze_path).select(
        "order_id", "source_file"
    )
    assert_same_rows(bronze_df, [("o", "first 1%.csv"), ("o", "again.csv")])


def test_file_restored_in_parts_loads_same_rows_as_original(spark, tmp_path):
    raw_lines = [
        "",
        " ",
        "",
        "",
        "Row ID,Order ID",
        "1,a",
        "",
        "",
        "",
        "",
        "",
        "",
        "2,b",
        "3,c",
        "4,d",
    ]
    archive_rows = [
        ("big.csv", line_number, RUN_AT, text)
        for line_number, text in enumerate(raw_lines, 1)
    ]
    random.Random(1).shuffle(archive_rows)
    restore_files(
        make_df(spark, ARCHIVE_SCHEMA, archive_rows), str(tmp_path), lines_per_part=3
    )
    restored_df = read_csv(spark, Landing(str(tmp_path)))
    assert len(restored_df.inputFiles()) == 6
    expected = [
        (row_id, order_id, "big.csv") for row_id, order_id in enumerate("abcd", 1)
    ]
    assert_same_rows(restored_df.select("row_id", "order_id", "source_file"), expected)

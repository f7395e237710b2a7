"""Tests for the query plan properties that drive performance on large tables."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from salestrata.jobs.defaults import RUN_AT
from salestrata.operators.activity import line_activity, month_end_activity
from salestrata.operators.conform import (
    MONTHLY_PARTITIONING,
    order_date_between,
    with_audit_columns,
    with_partition_columns,
    with_parsed_dates,
)
from salestrata.operators.dedup import orders_from_lines
from salestrata.operators.history import change_log, get_orders_as_of
from salestrata.operators.merge import FAR_FUTURE, classify_changes, merge_versions
from salestrata.operators.repair import compact_history
from salestrata.plans.gold_sales import import_history, merge_gold_sales
from salestrata.plans.silver import refresh_silver, upsert_silver
from salestrata.quality.history import audit_history
from salestrata.reports.customers import get_top_customers
from salestrata.sources.inputs import InputReader
from salestrata.storage.table import Table, cluster_for_writing
from tests.helpers import plan_of

pytestmark = pytest.mark.usefixtures("no_automatic_broadcast")


@pytest.fixture
def inputs(spark, data_root) -> InputReader:
    return InputReader(spark, str(data_root / "sf0.001"))


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


def test_merge_uses_one_join_and_shuffles_each_side_once(inputs):
    plan = plan_of(
        merge_versions(orders_from_lines(inputs.lines()), inputs.history(), RUN_AT)
    )
    assert len(re.findall(r"\w+Join ", plan)) == 1
    assert count_shuffles(plan) == 2
    assert "partial_min" in plan and "product_name" not in plan


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written to a table."""
    plans, original_store = [], Table._store

    def store_spy(table, df, *args, **kwargs):
        plans.append(plan_of(df))
        return original_store(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_store", store_spy)
    return plans


def test_gold_merge_pushes_down_is_current_and_does_not_shuffle_closed_rows(
    spark, inputs, tmp_path, written_plans
):
    gold = Table(spark, str(tmp_path / "gold"), MONTHLY_PARTITIONING)
    import_history(inputs.history(), gold)
    merge_gold_sales(inputs.lines(), gold, RUN_AT)
    _, rejects_plan, merge_plan = written_plans
    assert (
        "IsNull(is_current)" in rejects_plan
        and "EqualTo(is_current,true)" in merge_plan
    )
    passthrough_nodes = re.findall(r"(?m)^ *\+- .*", merge_plan.partition("Union")[2])
    assert "Not(EqualTo(is_current,true))" in passthrough_nodes[-1]
    assert not count_shuffles("".join(passthrough_nodes))


def test_upsert_copies_unaffected_rows_without_shuffle(
    spark, inputs, tmp_path, written_plans
):
    silver = Table(spark, str(tmp_path / "silver"), MONTHLY_PARTITIONING)
    refresh_silver(inputs.bronze(), silver, RUN_AT)
    upsert_silver(with_parsed_dates(inputs.updates()), silver, RUN_AT)
    shuffled_plan, passthrough_plan = re.split(r"\n {6}[:+]- ", written_plans[-1])[1:]
    assert "product_name" in passthrough_plan and not re.search(
        r"hashpartitioning\((row_id|part)", passthrough_plan
    )
    assert (
        "_bits"
        in shuffled_plan.partition("hashpartitioning(row_id")[2].partition("FileScan")[
            0
        ]
    )


def test_classify_changes_shuffles_each_side_once(inputs):
    changes_df = classify_changes(orders_from_lines(inputs.lines()), inputs.history())
    assert count_shuffles(plan_of(changes_df)) == 2


@pytest.mark.parametrize("activity", [line_activity, month_end_activity])
def test_activity_shuffles_once_and_prunes_columns(inputs, activity):
    plan = plan_of(activity(inputs.lines()))
    assert count_shuffles(plan) == 1
    assert "Join" not in plan and "ship_date" not in plan


@pytest.mark.parametrize(
    "walk",
    [
        change_log,
        compact_history,
        lambda history_df: audit_history(history_df, FAR_FUTURE),
    ],
)
def test_history_window_operations_shuffle_once(inputs, walk):
    assert count_shuffles(plan_of(walk(inputs.history()))) == 1


def test_as_of_filter_is_pushed_down_to_history_scan(inputs):
    plan = plan_of(get_orders_as_of(inputs.history(), RUN_AT))
    assert "LessThanOrEqual(start_date" in plan and "GreaterThan(end_date" in plan


def test_rank_limit_is_applied_before_shuffle(inputs):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(get_top_customers(inputs.lines()))
    )


def test_audit_columns_are_added_after_shuffle(inputs):
    df = with_partition_columns(
        with_audit_columns(inputs.lines(), "the/location", RUN_AT), MONTHLY_PARTITIONING
    )
    after_sort, _, before_sort = plan_of(
        cluster_for_writing(df, MONTHLY_PARTITIONING)
    ).partition("Sort")
    assert "the/location" in after_sort and "the/location" not in before_sort


def test_date_range_filter_prunes_partitions(spark, inputs, tmp_path):
    table = Table(spark, str(tmp_path / "lines"), MONTHLY_PARTITIONING)
    table.publish(
        with_partition_columns(
            inputs.lines().select("order_date"), MONTHLY_PARTITIONING
        )
    )
    start = lit(date(2018, 12, 20))
    end = lit(date(2019, 1, 10))
    filtered_df = table.read().filter(order_date_between(table.read(), start, end))
    assert re.search(r"PartitionFilters: \[[^\]]*partition_month", plan_of(filtered_df))
    assert (
        filtered_df.count()
        == inputs.lines().filter(col("order_date").between(start, end)).count()
    )

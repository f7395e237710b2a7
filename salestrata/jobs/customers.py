"""Customer activity, customer history and identity resolution jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salestrata.identity.clusters import cluster_accounts, aggregate_activity_by_person
from salestrata.identity.conflicts import find_identity_conflicts
from salestrata.identity.fuzzy import match_accounts
from salestrata.jobs.defaults import OPEN_END, RUN_AT, new_table, get_shared_table
from salestrata.operators.activity import (
    ACTIVITY_COUNTS,
    month_end_activity,
    compute_order_activity,
    split_names,
)
from salestrata.operators.conform import (
    MONTHLY_PARTITIONING,
    with_partition_columns,
    with_parsed_dates,
)
from salestrata.operators.merge import Versioning
from salestrata.operators.versions import versions_from_latest_lines
from salestrata.plans.gold_customer import refresh_activity, refresh_gold_customer
from salestrata.plans.upsert import upsert_latest
from salestrata.schemas import (
    COUNTED_COLUMNS,
    CUSTOMER_DETAIL_COLUMNS,
    CUSTOMER_GROUP_COLUMNS,
    UPDATE_SORT_COLUMNS,
)
from salestrata.sources.inputs import InputReader
from salestrata.storage.workspace import new_work_folder

ACCOUNT_VERSIONING = Versioning(
    "customer_id", CUSTOMER_DETAIL_COLUMNS, CUSTOMER_DETAIL_COLUMNS, OPEN_END
)


def silver_to_gold_customer(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Refresh gold customer with split names and trailing 1, 6 and 12-month order line counts."""
    gold_table = get_shared_table(spark, "gold_customer")
    refresh_gold_customer(InputReader(spark, data_dir).lines(), gold_table, run_at)
    return gold_table.read()


def customer_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer name into first and last name, using the same rule as gold customer."""
    return split_names(InputReader(spark, data_dir).bronze())


def customer_activity_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer activity by counting distinct orders instead of order lines."""
    return compute_order_activity(InputReader(spark, data_dir).lines())


def customer_activity_backfill(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Backfill month-end snapshots of customer activity in the latest months for trend reports."""
    return month_end_activity(InputReader(spark, data_dir).lines(), months)


def gold_customer_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customer activity, then incrementally refresh updated months and shifted windows."""
    inputs = InputReader(spark, data_dir)
    location = new_work_folder(spark, "activity")
    columns = ["row_id", *COUNTED_COLUMNS]
    lines_table = new_table(spark, "counted_lines", MONTHLY_PARTITIONING)
    lines_table.publish(
        with_partition_columns(inputs.lines().select(columns), MONTHLY_PARTITIONING)
    )
    refresh_activity(lines_table, location)

    upsert_latest(
        with_parsed_dates(inputs.updates().select(*columns, *UPDATE_SORT_COLUMNS)),
        lines_table,
        "row_id",
    )
    return (
        refresh_activity(lines_table, location)
        .read()
        .select(*CUSTOMER_GROUP_COLUMNS, *ACTIVITY_COUNTS)
    )


def customer_history_from_extracts(
    spark: SparkSession, data_dir: str, *, versioning: Versioning = ACCOUNT_VERSIONING
) -> DataFrame:
    """Store an SCD Type 2 history of account name, segment and country from the daily exports."""
    extracts = with_parsed_dates(InputReader(spark, data_dir).extracts())
    history_table = get_shared_table(spark, "customer_history")
    history_table.publish(versions_from_latest_lines(extracts, versioning))
    return history_table.read()


def customer_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that produce multiple rows in gold customer, and flag the latest variant."""
    return find_identity_conflicts(InputReader(spark, data_dir).lines())


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each person's accounts by name and postal code, across name and address changes."""
    return cluster_accounts(InputReader(spark, data_dir).bronze())


def customer_activity_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per person instead of per account by summing over each account cluster."""
    return aggregate_activity_by_person(InputReader(spark, data_dir).lines())


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts of the same person whose names are misspelled, abbreviated or reordered."""
    return match_accounts(InputReader(spark, data_dir).bronze())


def account_form_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sign-ups under similar names, including new accounts with no orders yet."""
    matches = match_accounts(InputReader(spark, data_dir).forms().distinct())
    return matches.withColumnsRenamed(
        {"line_count": "form_count", "person_lines": "person_forms"}
    )

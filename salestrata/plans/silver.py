"""Publish silver: typed order lines partitioned by order date."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from salestrata.functions.dates import DAY_FIRST_FORMAT
from salestrata.operators.conform import (
    DAILY_PARTITIONING,
    INVALID_DATES,
    conform,
    with_audit_columns,
    with_partition_columns,
)
from salestrata.plans.upsert import upsert_latest
from salestrata.storage.edition import Edition, partition_of
from salestrata.storage.table import Table

log = logging.getLogger(__name__)


def refresh_silver(
    bronze_df: DataFrame,
    table: Table,
    run_at: datetime,
    date_format: str = DAY_FIRST_FORMAT,
    naming: str = "plain",
    as_text: Sequence[str] = ("order_id",),
) -> Edition:
    """Fully refresh silver from bronze. The edition's counts include the number of invalid dates."""
    lines_df = with_audit_columns(
        conform(bronze_df, date_format, naming, as_text), table.location, run_at
    )
    edition = table.publish(
        with_partition_columns(lines_df, table.partition_by), tallies=[INVALID_DATES]
    )
    if edition.counts[INVALID_DATES]:
        log.warning("%d dates were not %s", edition.counts[INVALID_DATES], date_format)
    return edition


def append_to_silver(bronze_df: DataFrame, table: Table, run_at: datetime) -> Edition:
    """Append a batch of bronze rows to silver, conformed as in a full refresh."""
    lines_df = with_audit_columns(
        conform(bronze_df).drop(INVALID_DATES), table.location, run_at
    )
    return table.append(with_partition_columns(lines_df, table.partition_by))


def upsert_silver(updates_df: DataFrame, table: Table, run_at: datetime) -> Edition:
    """Upsert the latest typed update for each ``row_id``, replacing all stored lines with that id."""
    lines_df = updates_df.drop("delivered_at").withColumn(
        "source_file", lit(None).cast("string")
    )
    return upsert_latest(
        with_audit_columns(lines_df, table.location, run_at), table, "row_id"
    )


def read_latest_partition(silver: Table) -> DataFrame | None:
    """Read the latest order date partition, or return None if there are no date partitions."""
    edition = silver.current
    date_partitions = [
        partition
        for partition in map(partition_of, edition.leaves)
        if None not in partition
    ]
    if (
        not date_partitions
        or tuple(edition.partition_by)
        != DAILY_PARTITIONING[: len(edition.partition_by)]
    ):
        return None
    return silver.read_as(
        edition.schema,
        [max(tuple(map(int, partition)) for partition in date_partitions)],
    )

"""Upsert into a large table by rewriting only the affected partitions."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, struct
from pyspark.sql.types import StructType

from salestrata.operators.conform import with_partition_columns
from salestrata.operators.dedup import (
    get_latest_updates,
    filter_non_null_keys,
    filter_null_keys,
)
from salestrata.operators.membership import prefilter_by_keys, split_by_keys
from salestrata.schemas import UPDATE_SORT_COLUMNS, quoted
from salestrata.session import create_empty_df
from salestrata.storage.edition import Edition, Partition
from salestrata.storage.table import Table
from salestrata.storage.workspace import Measured, materialize, materialize_with_stats

log = logging.getLogger(__name__)

REJECTS = "rejects"


def get_changed_keys(changes_df: DataFrame, key: str) -> Measured:
    """Materialize the distinct non-null keys in ``changes_df``."""
    return materialize_with_stats(
        filter_non_null_keys(changes_df, key).select(key).distinct()
    )


def collect_partitions_expr(table: Table) -> Column:
    """Build an aggregate, ``_folders``, of the distinct partitions that contain a key's rows."""
    partition = struct(lit(True).alias("_stored"), *table.partition_by)
    return collect_set(partition).alias("_folders")


def find_affected_partitions(table: Table, *dfs: DataFrame) -> list[Partition]:
    """Return the distinct table partitions that the rows in ``dfs`` belong to."""
    partition_dfs = [df.select(lit(True), *table.partition_by) for df in dfs]
    return [
        tuple(row[1:])
        for row in reduce(DataFrame.union, partition_dfs).distinct().collect()
    ]


def _widen_schema(table: Table, changes_df: DataFrame) -> StructType:
    """Return the stored schema with types widened to fit the changes and new columns appended."""
    empty_df = create_empty_df(table.spark, table.current.schema)
    return empty_df.unionByName(changes_df, allowMissingColumns=True).schema


def _filter_newer_updates(
    latest_df: DataFrame, stored_df: DataFrame, table: Table, key: str
) -> DataFrame:
    """Return updates newer than all stored rows for their key, with those rows' partitions."""
    sort_key = struct(*UPDATE_SORT_COLUMNS)
    stored_latest_df = stored_df.groupBy(key).agg(
        F.max(sort_key).alias("_held"), collect_partitions_expr(table)
    )
    joined_df = latest_df.join(stored_latest_df, key, "left")
    return joined_df.filter(col("_held").isNull() | (sort_key > col("_held"))).drop(
        "_held"
    )


def upsert_latest(messages: DataFrame, table: Table, key: str) -> Edition:
    """Upsert ``messages``, keeping the latest row, stored or incoming, for each of their keys.

    Any message supersedes stored rows that did not come from a message. Rows for other keys are
    preserved, including duplicates, and messages with a null key go to the rejects table. The
    upsert is idempotent and independent of the order in which messages are applied.

    Conflicts are resolved using only keys and update times. Full rows are then read from just the
    affected partitions, and rows that cannot match a message are copied without a shuffle.
    """
    table.companion(REJECTS).append(filter_null_keys(messages, key))
    latest_df = with_partition_columns(
        get_latest_updates(messages, key), table.partition_by
    )
    if table.current is None:
        return table.publish(latest_df)
    schema = _widen_schema(table, latest_df)

    keys = get_changed_keys(messages, key)
    candidates_df = prefilter_by_keys(table.read_as(schema), keys, key)
    upserts_df = materialize(
        _filter_newer_updates(latest_df, candidates_df, table, key)
    )
    partitions = find_affected_partitions(
        table, upserts_df, upserts_df.select(inline("_folders"))
    )
    if not partitions and schema.names == table.current.schema.names:
        return table.current

    log.info("rewriting %d folders of %s", len(partitions), table.location)
    stored_split = split_by_keys(
        table.read_as(schema, partitions), keys.subset(upserts_df.select(key)), key
    )
    output_df = stored_split.moved.unionByName(upserts_df, allowMissingColumns=True)
    output_df = output_df.select(*map(quoted, schema.names))
    return table.replace_partitions(
        output_df, partitions, carried=stored_split.in_place
    )

"""Publishing gold sales: the history of every order's shipping details."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, raise_error, struct, when

from salestrata.operators.conform import with_audit_columns, with_partition_columns
from salestrata.operators.dedup import (
    get_latest_updates,
    orders_from_lines,
    filter_non_null_keys,
    filter_null_keys,
)
from salestrata.operators.membership import prefilter_by_keys, split_by_keys
from salestrata.operators.merge import (
    OnMissing,
    Versioning,
    get_closed_versions,
    merge_current,
)
from salestrata.operators.repair import repair_intervals
from salestrata.plans.upsert import (
    REJECTS,
    get_changed_keys,
    find_affected_partitions,
    collect_partitions_expr,
)
from salestrata.schemas import (
    UPDATE_SORT_COLUMNS,
    HISTORY_SCHEMA,
    ORDER_VALUE_COLUMNS,
    VALIDITY_COLUMNS,
    VERSION_COLUMNS,
)
from salestrata.storage.edition import Edition, Partition
from salestrata.storage.table import Table
from salestrata.storage.workspace import Measured, materialize

REMOVED = "removed"

_LINEAGE_TYPES = {"row_id": "long", "source_file": "string"}


def import_history(history: DataFrame, table: Table) -> Edition:
    """Store a history that was kept elsewhere, row for row, so that merges can continue it."""
    return table.publish(
        with_partition_columns(history.to(HISTORY_SCHEMA), table.partition_by)
    )


def read_history(
    table: Table, partitions: Iterable[Partition] | None = None
) -> DataFrame:
    """Gold sales with its declared schema; no rows if there is no table yet."""
    return table.read_as(HISTORY_SCHEMA, partitions)


def _validate_and_write_rejects(
    lines: DataFrame,
    history: DataFrame,
    table: Table,
    run_at: datetime,
    *,
    all_lines: bool,
) -> None:
    """Put rows without an order id in the rejects table, and stop at a null flag or bound.

    Such a version would be neither current nor closed, and vanish in the merge. All tests are for
    nulls, so Parquet's statistics spare reading sound files. ``all_lines`` means a full export,
    whose rejected lines replace the earlier ones instead of repeating them.
    """
    rejects = table.companion(REJECTS, ["side"])
    if rejects.is_up_to_date:
        return
    if rejects.current and not rejects.current.partition_by:
        # Rejects that were stored without folders get them once.
        rejects.publish(rejects.read())
    flag, start, end = (col(name).isNull() for name in VALIDITY_COLUMNS)
    failure = raise_error(
        f"{table.location} has a row with a null in {', '.join(VALIDITY_COLUMNS)}"
    )
    side = when(flag | start | end, failure).otherwise("target").alias("side")
    target = history.filter(col("order_id").isNull() | flag | start | end)
    lineage = [
        (col(name) if name in lines.columns else lit(None)).try_cast(kind).alias(name)
        for name, kind in _LINEAGE_TYPES.items()
    ]
    source = filter_null_keys(lines, "order_id").select(
        lit("source").alias("side"), "order_id", *ORDER_VALUE_COLUMNS, *lineage
    )
    rows = source.unionByName(
        target.select(side, *VERSION_COLUMNS), allowMissingColumns=True
    )
    stamped = rows.withColumn("execution_datetime", lit(run_at))
    rejects.replace_partitions(stamped, [("source",)] if all_lines else [])


def _prepare_for_write(
    versions: DataFrame, table: Table, run_at: datetime
) -> DataFrame:
    return with_partition_columns(
        with_audit_columns(versions, table.location, run_at), table.partition_by
    )


def merge_gold_sales(
    lines: DataFrame,
    table: Table,
    run_at: datetime,
    versioning: Versioning = Versioning(),
    on_missing: OnMissing = OnMissing.DROP,
    history: DataFrame | None = None,
) -> Edition:
    """Merge a full set of typed lines into the stored history, or the given one, and publish it.

    Closed versions are copied from folder to folder without a shuffle. That also keeps them in
    files of their own, which the next merge skips when it reads the current ones. Rows without an
    order id, from either side, go to the rejects table beside it.
    """
    history = read_history(table) if history is None else history
    merged = merge_current(
        orders_from_lines(lines), history, run_at, versioning, on_missing
    )
    _validate_and_write_rejects(lines, history, table, run_at, all_lines=True)
    past = _prepare_for_write(get_closed_versions(history, versioning), table, run_at)
    return table.publish(_prepare_for_write(merged, table, run_at), carried=past)


def _find_changed_orders(
    orders: Measured, source: DataFrame, table: Table, versioning: Versioning
) -> DataFrame:
    """Those of the orders that a merge would alter, with their source values and ``_folders``."""
    state = struct(*versioning.tracked)
    current = prefilter_by_keys(
        read_history(table).filter("is_current"), orders, "order_id"
    )
    held = (
        with_partition_columns(current, table.partition_by)
        .groupBy("order_id")
        .agg(
            F.min(state).alias("_least"),
            F.max(state).alias("_most"),
            collect_partitions_expr(table),
        )
    )
    incoming = orders.rows.join(source.withColumn("_state", state), "order_id", "left")
    new, least, most = map(col, ("_state", "_least", "_most"))
    agrees = new.eqNullSafe(least) & new.eqNullSafe(most)
    return incoming.join(held, "order_id", "left").filter(~agrees)


def merge_orders(
    orders: Measured,
    source: DataFrame,
    delivered: DataFrame,
    table: Table,
    run_at: datetime,
    versioning: Versioning = Versioning(),
    on_missing: OnMissing = OnMissing.KEEP,
) -> Edition:
    """Merge only some ``orders``, whose values are in ``source`` unless they have been withdrawn.

    A folder is rewritten only if one of its versions opens, closes or goes, or lacks an order id.
    The ``delivered`` rows that lack one are added to the rejects.
    """
    history = read_history(table)
    _validate_and_write_rejects(delivered, history, table, run_at, all_lines=False)
    changes = materialize(_find_changed_orders(orders, source, table, versioning))
    incoming = changes.filter(col("_state").isNotNull()).select(source.columns)
    unkeyed = filter_null_keys(history, "order_id")
    placed = [
        with_partition_columns(rows, table.partition_by) for rows in (incoming, unkeyed)
    ]
    partitions = find_affected_partitions(
        table, *placed, changes.select(inline("_folders"))
    )
    if table.current and not partitions:
        return table.confirm()

    stored = filter_non_null_keys(read_history(table, partitions), "order_id").select(
        versioning.columns
    )
    changed = orders.subset(changes.select("order_id"))
    current = split_by_keys(stored.filter("is_current"), changed, "order_id")
    merged = merge_current(
        incoming, materialize(current.named), run_at, versioning, on_missing
    )
    rows = _prepare_for_write(merged.unionByName(current.moved), table, run_at)
    untouched = current.in_place.unionByName(get_closed_versions(stored, versioning))
    carried = _prepare_for_write(untouched, table, run_at)
    return table.replace_partitions(rows, partitions, carried=carried)


def upsert_gold_sales(
    updates: DataFrame,
    table: Table,
    run_at: datetime,
    versioning: Versioning = Versioning(),
) -> Edition:
    """Merge each edited order's latest typed message; all other orders stay as they are."""
    source = get_latest_updates(
        updates.select("order_id", *UPDATE_SORT_COLUMNS, *ORDER_VALUE_COLUMNS),
        "order_id",
    )
    orders = get_changed_keys(updates, "order_id")
    return merge_orders(orders, source, updates, table, run_at, versioning)


def propagate_silver_updates(
    updates: DataFrame,
    silver: Table,
    table: Table,
    run_at: datetime,
    versioning: Versioning = Versioning(),
    on_missing: OnMissing = OnMissing.DROP,
) -> Edition:
    """Merge the orders that gained, lost or changed a line when this run applied the updates.

    Each is judged on all the lines that it now has in silver, as a full merge would judge it.
    """
    edits = filter_non_null_keys(updates, "row_id")
    named = edits.select("order_id")
    if earlier := silver.edition_before(silver.label):
        lines = silver.read(earlier).select("row_id", "order_id")
        replaced = split_by_keys(
            lines, get_changed_keys(edits, "row_id"), "row_id"
        ).named
        named = named.union(replaced.select("order_id"))
    orders = get_changed_keys(named, "order_id")
    source = orders_from_lines(prefilter_by_keys(silver.read(), orders, "order_id"))
    return merge_orders(orders, source, edits, table, run_at, versioning, on_missing)


def publish_repaired_history(
    history: DataFrame, table: Table, open_end: datetime
) -> Edition:
    """Publish the history with sound intervals, and beside it the rows that had to go."""
    repair = repair_intervals(history, open_end)
    repair.verdicts.persist()
    try:
        table.companion(REMOVED).publish(repair.removed)
        return table.publish(with_partition_columns(repair.history, table.partition_by))
    finally:
        repair.verdicts.unpersist()

"""Merge a source snapshot into a slowly changing dimension (SCD) Type 2 history.

Changes are detected with a single full outer join on the key; closed versions bypass the join.
Values are compared directly with null-safe equality, so hash collisions cannot mask a change.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from salestrata.functions.hashing import concat_hash, null_safe_hash
from salestrata.operators.dedup import filter_non_null_keys
from salestrata.operators.skew import find_hot_keys
from salestrata.schemas import ORDER_VALUE_COLUMNS, SHIPPING_COLUMNS, VALIDITY_COLUMNS
from salestrata.storage.workspace import materialize

FAR_FUTURE = datetime(9999, 12, 31, tzinfo=UTC)


class OnMissing(StrEnum):
    """How to handle a current version whose key is missing from the source."""

    DROP = "drop"
    KEEP = "keep"
    EXPIRE = "expire"


@dataclass(frozen=True)
class Versioning:
    """SCD Type 2 settings, with defaults for the gold sales table.

    Each version stores the ``values`` columns for a ``key``. Only a change in a ``tracked`` column
    creates a new version. Current versions use ``open_end`` as their end date.
    """

    key: str = "order_id"
    values: tuple[str, ...] = ORDER_VALUE_COLUMNS
    tracked: tuple[str, ...] = SHIPPING_COLUMNS
    open_end: datetime = FAR_FUTURE

    def __post_init__(self):
        if not self.tracked or not set(self.tracked) <= set(self.values):
            raise ValueError(
                f"track at least one column, and only among {', '.join(self.values)}"
            )
        if self.open_end.utcoffset() is None:
            raise ValueError("the open end needs a time zone")

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.values, *VALIDITY_COLUMNS]

    @property
    def untracked(self) -> list[str]:
        return [name for name in self.values if name not in self.tracked]

    def validity(self, start: Column, end: Column) -> list[Column]:
        """Build the validity columns from ``start`` and ``end``; a null end means current."""
        return [
            end.isNull().alias("is_current"),
            start.alias("start_date"),
            coalesce(end, lit(self.open_end)).alias("end_date"),
        ]


def _incoming_state(versioning: Versioning) -> Column:
    """Return the source's tracked values as a struct matching ``held``, or null if absent."""
    incoming = col("incoming")
    state = struct(*[incoming[name].alias(name) for name in versioning.tracked])
    return when(incoming.isNotNull(), state)


def _shuffle_join_current(
    source: DataFrame, current: DataFrame, versioning: Versioning
) -> DataFrame:
    """Shuffle-join source rows to current versions for non-hot keys.

    A corrupt history may have several current rows per key, but at most one version may be
    inserted. With those rows sorted by state, an unmatched incoming state has exactly one insertion
    point, and only the row at that point is flagged with ``opens``. The sort reuses the join's
    shuffle.
    """
    new_state = _incoming_state(versioning)
    old_state = col("held")
    state_window = Window.partitionBy(versioning.key).orderBy(old_state)
    neighbours = {
        "below": lag(old_state).over(state_window),
        "above": lead(lit(True)).over(state_window),
    }
    joined = source.join(current.withColumns(neighbours), versioning.key, "full_outer")
    sorts_just_before = (new_state < old_state) & (
        col("below").isNull() | (col("below") < new_state)
    )
    sorts_after_last = (new_state > old_state) & col("above").isNull()
    needs_insert = col("incoming").isNotNull() & (
        old_state.isNull() | sorts_just_before | sorts_after_last
    )
    return joined.withColumn("opens", needs_insert).drop(*neighbours)


def _broadcast_join_current(
    source: DataFrame, current: DataFrame, versioning: Versioning
) -> DataFrame:
    """Join hot keys without shuffling their current rows, broadcasting at most one row per key."""
    key = versioning.key
    joined = current.join(broadcast(source), key, "left")
    unchanged_keys = (
        joined.filter(_incoming_state(versioning) == col("held")).select(key).distinct()
    )
    inserts = source.join(broadcast(unchanged_keys), key, "left_anti")
    return joined.withColumn("opens", lit(False)).unionByName(
        inserts.withColumn("opens", lit(True)), allowMissingColumns=True
    )


def _join_current_versions(
    source: DataFrame, history: DataFrame, versioning: Versioning
) -> DataFrame:
    """Join each current version to its source row (``incoming``); either side may be absent.

    The version's tracked values are packed into the ``held`` struct; its other columns keep their
    names. ``opens`` is true on exactly one row of every key that needs a new version.
    """
    key = versioning.key
    source = filter_non_null_keys(source, key).select(
        key, struct(*versioning.values).alias("incoming")
    )
    current = filter_non_null_keys(history, key).filter("is_current")
    is_hot = find_hot_keys(current, [key], matched_with=source)
    stored_state = struct(*versioning.tracked).alias("held")
    current = current.select(
        key, stored_state, *versioning.untracked, "start_date", "end_date"
    )
    if is_hot is None:
        return _shuffle_join_current(source, current, versioning)
    non_hot_joined = _shuffle_join_current(
        source.filter(~is_hot), current.filter(~is_hot), versioning
    )
    hot_joined = _broadcast_join_current(
        materialize(source.filter(is_hot)), current.filter(is_hot), versioning
    )
    return non_hot_joined.unionByName(hot_joined)


def merge_versions(
    source: DataFrame,
    history: DataFrame,
    run_at: datetime,
    versioning: Versioning = Versioning(),
    on_missing: OnMissing = OnMissing.DROP,
) -> DataFrame:
    """Merge a source with one row per key into the history and return the result.

    A current version is left unchanged if its tracked values match the source row, and is closed at
    ``run_at`` if they differ. A source row that matches no current version is inserted as a new
    version. Rows with null keys are dropped. The merge is idempotent.
    """
    merged = merge_current(source, history, run_at, versioning, on_missing)
    return merged.unionByName(get_closed_versions(history, versioning))


def get_closed_versions(history: DataFrame, versioning: Versioning) -> DataFrame:
    """Return the closed versions, which ``merge_versions`` passes through unchanged."""
    return (
        filter_non_null_keys(history, versioning.key)
        .filter(~col("is_current"))
        .select(versioning.columns)
    )


def merge_current(
    source: DataFrame,
    history: DataFrame,
    run_at: datetime,
    versioning: Versioning,
    on_missing: OnMissing,
) -> DataFrame:
    """Merge the source with the current versions only; see ``merge_versions``."""
    if run_at >= versioning.open_end:
        raise ValueError(
            f"the run at {run_at} is not before the open end, {versioning.open_end}"
        )
    run_timestamp = lit(run_at)
    on_missing = OnMissing(on_missing)
    stored_state = col("held")
    incoming = col("incoming")
    is_insert = col("opening")
    is_retained = stored_state.isNotNull() & (
        incoming.isNotNull() | (on_missing is not OnMissing.DROP)
    )
    remains_current = coalesce(
        _incoming_state(versioning) == stored_state, lit(on_missing is OnMissing.KEEP)
    )
    end = (
        when(is_insert, versioning.open_end)
        .when(remains_current, col("end_date"))
        .otherwise(run_timestamp)
    )

    def resolve_value(name: str) -> Column:
        stored_value = stored_state[name] if name in versioning.tracked else col(name)
        return when(is_insert, incoming[name]).otherwise(stored_value).alias(name)

    # Each joined row produces up to two rows: the existing version and the newly inserted one.
    insert_flags = array(when(is_retained, False), when(col("opens"), True))
    return (
        _join_current_versions(source, history, versioning)
        .withColumn("opening", explode(insert_flags))
        .filter(is_insert.isNotNull())
        .select(
            versioning.key,
            *map(resolve_value, versioning.values),
            (is_insert | remains_current).alias("is_current"),
            when(is_insert, run_timestamp)
            .otherwise(col("start_date"))
            .alias("start_date"),
            end.alias("end_date"),
        )
    )


def classify_changes(
    source: DataFrame, history: DataFrame, versioning: Versioning = Versioning()
) -> DataFrame:
    """Classify each key as new, unchanged, changed or missing, without applying the merge.

    Before the join, the history is aggregated to one row per key with the set of its current
    states. For hot keys, only the state that matches the source is collected.
    """
    key = versioning.key
    state = struct(*versioning.tracked)
    stored_state = col("held")
    source = filter_non_null_keys(source, key).select(key, state.alias("incoming"))
    versions = filter_non_null_keys(history, key).select(
        key, "is_current", when(col("is_current"), state).alias("held")
    )
    is_hot = find_hot_keys(versions.filter("is_current"), [key], matched_with=source)
    if is_hot is not None:
        hot_joined = versions.filter(is_hot).join(
            broadcast(materialize(source.filter(is_hot))), key, "left"
        )
        hot_versions = hot_joined.withColumn(
            "held", when(stored_state == col("incoming"), stored_state)
        )
        versions = versions.filter(~is_hot).unionByName(hot_versions.drop("incoming"))
    count_conditions = {
        "current_rows": col("is_current"),
        "closed_rows": ~col("is_current"),
    }
    history_summary = versions.groupBy(key).agg(
        collect_set(stored_state).alias("held"),
        *(count_if(cond).alias(name) for name, cond in count_conditions.items()),
    )
    joined = source.join(history_summary, key, "full_outer").fillna(
        0, list(count_conditions)
    )
    change_class = (
        when(col("current_rows") == 0, "new")
        .when(col("incoming").isNull(), "missing")
        .when(array_contains(stored_state, col("incoming")), "unchanged")
        .otherwise("changed")
    )
    merge_candidates = joined.filter(
        col("incoming").isNotNull() | (col("current_rows") > 0)
    )
    return merge_candidates.select(
        key, change_class.alias("change_class"), *count_conditions
    )


def compute_fingerprints(
    source: DataFrame, history: DataFrame, versioning: Versioning = Versioning()
) -> DataFrame:
    """Return the tracked values and both of their hashes for source rows and current versions."""
    columns = [versioning.key, *versioning.tracked]
    source_rows = source.select(lit("source").alias("side"), *columns)
    target_rows = history.filter("is_current").select(
        lit("target").alias("side"), *columns
    )
    return filter_non_null_keys(
        source_rows.unionByName(target_rows), versioning.key
    ).withColumns(
        {
            "data_hash": concat_hash(versioning.tracked),
            "safe_hash": null_safe_hash(versioning.tracked),
        }
    )

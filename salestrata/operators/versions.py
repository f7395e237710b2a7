"""Backfill a full SCD Type 2 history from archived extracts or a change log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    get,
    lag,
    max_by,
    posexplode,
    sort_array,
    struct,
    unix_date,
)

from salestrata.functions.dates import utc_timestamp_at_hour
from salestrata.operators.dedup import (
    max_row_per_key,
    min_row_per_key,
    filter_non_null_keys,
)
from salestrata.operators.merge import Versioning
from salestrata.operators.timeline import Timeline

# The UTC hour of the daily run, at which that day's extract takes effect.
RUN_HOUR = 7


def build_extract_calendar(extracts: DataFrame) -> DataFrame:
    """Return each extract date with the previous and next extract dates.

    There is at most one row per calendar day, so the result is safe to broadcast.
    """
    extract_dates = extracts.agg(sort_array(collect_set("extract_date")).alias("days"))
    return extract_dates.select(
        "days", posexplode("days").alias("at", "extract_date")
    ).select(
        "extract_date",
        get("days", col("at") - 1).alias("previous_date"),
        get("days", col("at") + 1).alias("next_date"),
    )


def _versions_from_states(
    states: DataFrame, timeline: Timeline, versioning: Versioning
) -> DataFrame:
    """Build a version for each state change. Expects one row per key and ``seen_at``."""
    states = states.withColumn("state", struct(*versioning.tracked))
    states_with_previous = timeline.with_previous(states, ["seen_at"], "state")
    changes = states_with_previous.filter(
        ~col("state").eqNullSafe(col("previous.state"))
    )
    changes_with_next = timeline.with_next(
        changes.drop("state", "previous"), ["seen_at"]
    )
    validity = versioning.validity(col("seen_at"), col("next.seen_at"))
    return changes_with_next.select(versioning.key, *versioning.values, *validity)


def versions_from_updates(
    updates: DataFrame, versioning: Versioning = Versioning()
) -> DataFrame:
    """Build versions by event time, handling late, out-of-order and duplicate updates."""
    key = versioning.key
    events = filter_non_null_keys(updates, key).withColumnRenamed(
        "changed_at", "seen_at"
    )

    def build_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        states = max_row_per_key(
            df, [key, "seen_at"], ["update_id", *versioning.values]
        )
        return _versions_from_states(states, timeline, versioning)

    return Timeline.of(events, [key]).per_key(events, build_versions)


def versions_from_latest_lines(
    extracts: DataFrame, versioning: Versioning, run_hour: int = RUN_HOUR
) -> DataFrame:
    """Build versions from the line with the latest order date for each key and extract.

    A key missing from an extract keeps its version. Each key has at most one state per extract.
    """
    key = versioning.key
    order_date = col("order_date")
    newest_first = struct(
        order_date.isNull().alias("undated"), (-unix_date(order_date)).alias("age")
    )
    lines = filter_non_null_keys(extracts, key).withColumn("preference", newest_first)
    states = min_row_per_key(
        lines, [key, "extract_date"], ["preference", *versioning.values]
    )
    states = states.withColumn(
        "seen_at", utc_timestamp_at_hour(col("extract_date"), run_hour)
    )
    return _versions_from_states(states, Timeline([key]), versioning)


def versions_from_snapshots(
    extracts: DataFrame, versioning: Versioning = Versioning(), run_hour: int = RUN_HOUR
) -> DataFrame:
    """Build the history equivalent to merging each extract in order with ``OnMissing.EXPIRE``.

    Uses two shuffles regardless of the number of extracts. A key has at most one row per extract.
    """
    key = versioning.key
    states = min_row_per_key(
        filter_non_null_keys(extracts, key), [key, "extract_date"], versioning.values
    )
    states = states.join(broadcast(build_extract_calendar(extracts)), "extract_date")

    window = Window.partitionBy(key).orderBy("extract_date")
    state = struct(*versioning.tracked)
    is_consecutive = lag("next_date").over(window).eqNullSafe(col("extract_date"))
    is_same_version = is_consecutive & lag(state).over(window).eqNullSafe(state)
    flagged = states.withColumn("opens", ~is_same_version)
    numbered = flagged.withColumn("stretch", count_if("opens").over(window))

    versions = min_row_per_key(
        numbered,
        [key, "stretch"],
        ["extract_date", *versioning.values],
        ended_on=max_by("next_date", "extract_date"),
    )
    validity = versioning.validity(
        utc_timestamp_at_hour(col("extract_date"), run_hour),
        utc_timestamp_at_hour(col("ended_on"), run_hour),
    )
    return versions.select(key, *versioning.values, *validity)

"""Tests for the SCD Type 2 merge: each change type, and invariants across multiple runs."""

import random
from collections import defaultdict
from datetime import date, datetime
from itertools import pairwise

import pytest

from salestrata.operators.merge import FAR_FUTURE, OnMissing, Versioning, merge_versions
from salestrata.operators.versions import versions_from_snapshots
from tests.helpers import assert_same_rows, make_df, collect_tuples, utc

PARCEL_VERSIONING = Versioning(
    "parcel", values=("note", "mode", "city"), tracked=("mode", "city")
)
SOURCE_SCHEMA = "parcel string, note string, mode string, city string"
HISTORY_SCHEMA = (
    f"{SOURCE_SCHEMA}, is_current boolean, start_date timestamp, end_date timestamp"
)
THEN, NOW = utc(2024, 1, 1), utc(2024, 2, 1)


def run_merge(
    spark, source, history, on_missing=OnMissing.DROP, run_at=NOW
) -> list[tuple]:
    input_dfs = make_df(spark, SOURCE_SCHEMA, source), make_df(
        spark, HISTORY_SCHEMA, history
    )
    return collect_tuples(
        merge_versions(*input_dfs, run_at, PARCEL_VERSIONING, on_missing)
    )


def opened(values: tuple, start: datetime = THEN) -> tuple:
    return (*values, True, start, FAR_FUTURE)


def closed(values: tuple) -> tuple:
    return (*values, False, THEN, NOW)


def test_new_changed_and_unchanged_keys(spark):
    unchanged = ("same", "old note", "air", None)
    old = ("moved", None, "air", "here")
    updated = ("moved", None, "air", "there")
    new = ("new", None, None, None)
    source = [("same", "new note", "air", None), updated, new]
    merged = run_merge(spark, source, [opened(unchanged), opened(old)])
    assert_same_rows(
        merged, [opened(unchanged), closed(old), opened(updated, NOW), opened(new, NOW)]
    )


@pytest.mark.parametrize(
    ("before", "after"),
    [
        (("air", None), (None, "air")),
        (("a||b", "c"), ("a", "b||c")),
        (("", "x"), (None, "x")),
    ],
)
def test_detects_changes_that_hashing_concatenated_columns_would_miss(
    spark, before, after
):
    old = ("p", None, *before)
    new = ("p", None, *after)
    assert_same_rows(
        run_merge(spark, [new], [opened(old)]), [closed(old), opened(new, NOW)]
    )


@pytest.mark.parametrize(
    ("on_missing", "outcomes"), [("drop", []), ("keep", [opened]), ("expire", [closed])]
)
def test_keys_missing_from_source_follow_on_missing_policy(spark, on_missing, outcomes):
    missing_row = ("gone", None, "air", "here")
    closed_version = (*missing_row, False, utc(2023, 1, 1), THEN)
    merged = run_merge(spark, [], [closed_version, opened(missing_row)], on_missing)
    assert_same_rows(
        merged, [closed_version, *(outcome(missing_row) for outcome in outcomes)]
    )


def test_drops_rows_with_null_keys(spark):
    null_key_row = (None, None, "air", "here")
    assert (
        run_merge(
            spark,
            [null_key_row],
            [opened(null_key_row), closed(null_key_row)],
            OnMissing.KEEP,
        )
        == []
    )


@pytest.mark.parametrize("copies", [2, 600])
def test_key_with_multiple_current_rows_gets_at_most_one_new_version(spark, copies):
    current_modes = [None, "b", "d"]
    source = [
        (f"to {mode}", None, mode, None) for mode in [*current_modes, "a", "c", "e"]
    ]
    history = [
        (parcel, None, mode, None) for parcel, *_ in source for mode in current_modes
    ] * copies
    expected = [opened(row) if row in source else closed(row) for row in history]
    expected += [opened(row, NOW) for row in source if row not in history]
    assert_same_rows(
        run_merge(spark, source, [opened(row) for row in history]), expected
    )


def test_rejects_run_at_or_after_sentinel_end_date(spark):
    with pytest.raises(ValueError, match="open end"):
        run_merge(spark, [], [], run_at=FAR_FUTURE)


def test_only_stored_columns_can_be_tracked():
    with pytest.raises(ValueError, match="track"):
        Versioning(tracked=("colour",))


def generate_snapshots(num_days: int) -> dict[int, list[tuple]]:
    rng = random.Random(3)
    return {
        day: [
            (
                f"p{n}",
                f"day {day}",
                rng.choice([None, "air", "air"]),
                rng.choice([None, "x"]),
            )
            for n in range(60)
            if rng.random() < 0.8
        ]
        for day in range(1, num_days + 1)
    }


@pytest.mark.parametrize("on_missing", OnMissing)
def test_successive_merges_preserve_history_invariants(spark, on_missing):
    history = []
    for day, source in generate_snapshots(5).items():
        closed_versions = {row for row in history if not row[4]}
        history = run_merge(spark, source, history, on_missing, utc(2024, 1, day, 7))
        assert closed_versions <= set(history)
        current = {(row[0], *row[2:4]) for row in history if row[4]}
        expected = {(row[0], *row[2:]) for row in source}
        assert (
            current >= expected if on_missing is OnMissing.KEEP else current == expected
        )

    intervals_by_parcel = defaultdict(list)
    for parcel, *_, is_current, start, end in history:
        assert start < end and is_current == (end == FAR_FUTURE)
        intervals_by_parcel[parcel].append((start, end))
    for intervals in intervals_by_parcel.values():
        for (_, end), (next_start, _) in pairwise(sorted(intervals)):
            assert (
                end == next_start if on_missing is OnMissing.KEEP else end <= next_start
            )
    assert_same_rows(run_merge(spark, source, history, on_missing), history)


def test_backfill_matches_daily_incremental_merges(spark):
    snapshots, history = generate_snapshots(5), []
    for day, source in snapshots.items():
        history = run_merge(
            spark, source, history, OnMissing.EXPIRE, utc(2024, 1, day, 7)
        )
    snapshot_rows = [
        (*row, date(2024, 1, day))
        for day, source in snapshots.items()
        for row in source
    ]
    snapshots_df = make_df(spark, f"{SOURCE_SCHEMA}, extract_date date", snapshot_rows)
    assert_same_rows(versions_from_snapshots(snapshots_df, PARCEL_VERSIONING), history)

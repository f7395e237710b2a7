"""Tests for data skew: hot keys with a third of all rows change the query plan, not the results."""

import random
from datetime import date, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    nullifzero,
    sort_array,
    spark_partition_id,
    when,
)

from salestrata.operators.components import connected_components
from salestrata.operators.membership import prefilter_by_keys, split_by_keys
from salestrata.operators.merge import Versioning, merge_versions
from salestrata.operators.point_in_time import (
    MAX_VERSIONS_PER_ARRAY,
    with_version_at_shipping,
)
from salestrata.operators.skew import find_hot_keys, left_join_lookup
from salestrata.operators.timeline import Timeline
from salestrata.schemas import HISTORY_SCHEMA
from salestrata.session import session_settings
from salestrata.storage.workspace import materialize_with_stats
from tests.helpers import assert_same_rows, make_df, plan_of, collect_tuples, utc

pytestmark = pytest.mark.usefixtures("no_automatic_broadcast")

NUM_ROWS = 9000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key -1 has a third of the rows, null a sixth, others a few each."""
    row_id = col("id")
    key = when(row_id % 3 == 0, -1).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(NUM_ROWS, numPartitions=8).withColumn("key", key)


def get_max_partition_rows(df) -> int:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return max(
            count
            for _, count in collect_tuples(df.groupBy(spark_partition_id()).count())
        )


def test_detects_only_hot_keys(spark, skewed):
    is_hot = find_hot_keys(skewed, ["key"])
    assert_same_rows(skewed.filter(is_hot).select("key").distinct(), [(-1,), (None,)])
    assert find_hot_keys(skewed, ["id"]) is None
    assert find_hot_keys(spark.range(0), ["id"]) is None


def test_lookup_join_distributes_hot_keys_across_partitions(spark, skewed):
    lookup_df = spark.range(-1, 500).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    joined_df = left_join_lookup(skewed, lookup_df, ["key"])
    expected = [
        (key, row_id, key * 2 if key is not None and key < 500 else None)
        for row_id, key in collect_tuples(skewed)
    ]
    assert_same_rows(joined_df, expected)
    assert (
        get_max_partition_rows(joined_df)
        < NUM_ROWS / 6
        < get_max_partition_rows(skewed.join(lookup_df, "key", "left"))
    )


@pytest.mark.parametrize(("own_type", "other_type"), [("int", "long"), ("long", "int")])
def test_hot_keys_match_across_types(spark, skewed, own_type, other_type):
    df = skewed.withColumn("key", col("key").cast(own_type))
    names_df = make_df(
        spark, f"key {other_type}, name string", [(-1, "hot"), (5, "plain")]
    )
    assert_same_rows(
        left_join_lookup(df, names_df, ["key"]), df.join(names_df, "key", "left")
    )

    versioning = Versioning("key", ("name",), ("name",))
    valid_from = utc(2024, 1, 1)
    run_at = utc(2024, 2, 1)
    validity_cols = versioning.validity(lit(valid_from), lit(None))
    history_df = df.select("key", lit("hot").alias("name"), *validity_cols)
    merged_df = merge_versions(names_df, history_df, run_at, versioning).filter(
        "is_current"
    )
    assert_same_rows(
        merged_df.groupBy("key", "start_date").count(),
        [(-1, valid_from, 3000), (5, run_at, 1)],
    )


def test_hot_key_detection_scales_with_shuffle_partitions(spark):
    df = spark.range(1500 * 1001).withColumn("key", col("id") % 1500)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        is_hot = find_hot_keys(df, ["key"])
    assert df.filter(~is_hot).isEmpty()


def test_key_prefilter_is_approximate_and_split_is_exact(spark):
    df = spark.range(100_000).select(nullifzero(col("id").cast("int")).alias("key"))
    keys = materialize_with_stats(spark.range(50, 100_000, 50).toDF("key"))
    candidates_df = prefilter_by_keys(df, keys, "key")
    assert (
        candidates_df.filter(col("key") % 50 == 0).count()
        == 1999
        < candidates_df.count()
        < 3000
    )
    matched_df, false_positives_df, passthrough_df = split_by_keys(df, keys, "key")
    assert_same_rows(matched_df, keys.rows)
    assert 100_000 - 1999 - passthrough_df.count() == false_positives_df.count() < 1000
    assert "hashpartitioning(cast(key" in plan_of(false_positives_df)
    assert "hashpartitioning(cast(key" not in plan_of(passthrough_df)


def test_key_prefilter_computes_range_in_comparison_type(spark):
    keys = materialize_with_stats(make_df(spark, "id string", [("9",), ("10",)]))
    assert_same_rows(prefilter_by_keys(spark.range(20), keys, "id"), [(9,), (10,)])


def test_lookup_join_respects_broadcast_threshold(spark):
    df = spark.range(100)
    lookup = materialize_with_stats(spark.range(50).withColumn("found", lit(True)))
    assert "Broadcast" not in plan_of(left_join_lookup(df, lookup, ["id"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "BroadcastHashJoin" in plan_of(left_join_lookup(df, lookup, ["id"]))


def test_timeline_propagates_values_across_hot_key_partitions(skewed):
    df = skewed.withColumn("level", when(col("id") % 5 > 0, F.hash("id")))
    timeline = Timeline.of(df, ["key"])
    windowed_df = timeline.with_next(timeline.with_previous(df, ["id"]), ["id"])
    windowed_df = timeline.with_greatest_before(
        windowed_df, ["id"], col("level"), "record"
    )

    def max_ignoring_nulls(*levels):
        return max((level for level in levels if level is not None), default=None)

    expected = []
    sorted_rows = sorted(collect_tuples(df), key=lambda row: (str(row[1]), row[0]))
    for _, group in groupby(sorted_rows, key=lambda row: row[1]):
        ids, _, levels = zip(*group)
        running_max = [None, *accumulate(levels, max_ignoring_nulls)]
        expected += zip(ids, [None, *ids], [*ids[1:], None], running_max)
    actual_df = windowed_df.select("id", "previous.id", "next.id", "record").toDF(
        "a", "b", "c", "d"
    )
    assert_same_rows(actual_df, expected)
    assert (
        get_max_partition_rows(windowed_df.filter(col("record").isNotNull()))
        < NUM_ROWS / 6
    )


def test_point_in_time_join_handles_any_number_of_versions_per_order(spark):
    rng = random.Random(8)
    first_day = date(2019, 1, 1)
    history = []
    for order_id, count in {
        "few": 3,
        "many": MAX_VERSIONS_PER_ARRAY,
        "crowded": 4 * MAX_VERSIONS_PER_ARRAY,
    }.items():
        for version in range(count):
            start = utc(2019, 1, 1) + timedelta(hours=12 * rng.randrange(1500))
            start += timedelta(microseconds=rng.randint(-1, 1))
            end = start + timedelta(hours=12 * rng.choice([-1, 0, 1, 1, 2, 3, 70]))
            history.append(
                (order_id, None, None, f"mode {version}", None, False, start, end)
            )
    days = [None, *(first_day + timedelta(days=n) for n in range(-3, 800))]
    lines = [
        (order_id, day)
        for order_id in ("few", "many", "crowded", "unknown", None)
        for day in days
    ]

    def get_ship_mode_as_of(order_id: str, day: date | None) -> str | None:
        noon = day and utc(day.year, day.month, day.day, 12)
        valid_versions = [
            (v[6], v[3])
            for v in history
            if v[0] == order_id and noon and v[6] <= noon < v[7]
        ]
        return max(valid_versions)[1] if valid_versions else None

    joined_df = with_version_at_shipping(
        make_df(spark, "order_id string, ship_date date", lines),
        make_df(spark, HISTORY_SCHEMA, history),
    )
    expected = [(*line, get_ship_mode_as_of(*line)) for line in lines]
    assert_same_rows(
        joined_df.select("order_id", "ship_date", "known_ship_mode"), expected
    )


def test_connected_components_handles_chain_star_and_ring_graphs(spark):
    chain = range(200)
    star = range(1000, 4000)
    ring = range(5000, 5005)
    edges = [(node, node + 1) for node in chain[:-1]] + [(2500, node) for node in star]
    edges += [*zip(ring, [*ring[1:], ring[0]]), (9000, 9000), (9001, None)]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    groups = collect_tuples(
        components_df.groupBy("component").agg(sort_array(collect_list("member")))
    )
    assert sorted(members for _, members in groups) == [
        list(chain),
        list(star),
        list(ring),
    ]

"""Clustering of accounts that share a name and postal code, directly or transitively."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, replace

from salestrata.operators.activity import ACTIVITY_COUNTS, line_activity
from salestrata.operators.components import connected_components
from salestrata.operators.dedup import filter_non_null_keys
from salestrata.operators.skew import left_join_lookup
from salestrata.storage.workspace import materialize, materialize_with_stats


def count_name_variants(lines: DataFrame) -> DataFrame:
    """Return the ``count`` of order lines for each account, postal code and name."""
    group_columns = ["customer_id", "postal_code", "customer_name"]
    return filter_non_null_keys(lines, "customer_id").groupBy(*group_columns).count()


def with_clusters(
    accounts: DataFrame, links: DataFrame, **aggregations: Column
) -> DataFrame:
    """Add each account's cluster id (the lowest account id), cluster size and extra aggregates.

    ``accounts`` has one row per ``customer_id``; ``links`` holds edges between ids ``a`` and ``b``.
    """
    components = connected_components(links).withColumnRenamed("member", "customer_id")
    members = materialize(
        accounts.join(components, "customer_id", "left").withColumn(
            "component", coalesce("component", "customer_id")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    )
    return left_join_lookup(members, clusters, ["component"]).drop("component")


def cluster_accounts(lines: DataFrame) -> DataFrame:
    """Return each account with its cluster id and the cluster's account and order line counts.

    The match key is the postal code plus the lowercased name without spaces. Each account is linked
    only to the lowest account id with the same key, so the number of links grows linearly.
    """
    match_key = ["postal_code", "name"]
    normalized_name = replace(lower("customer_name"), lit(" ")).alias("name")
    variants = count_name_variants(lines).select(
        "customer_id", "postal_code", normalized_name, "count"
    )
    variants = materialize(variants)

    matchable = variants.filter((col("postal_code") != "") & (col("name") != ""))
    id_ranges = matchable.groupBy(*match_key).agg(
        F.min("customer_id").alias("a"), F.max("customer_id").alias("greatest")
    )
    hubs = materialize_with_stats(
        id_ranges.filter(col("a") != col("greatest")).drop("greatest")
    )
    links = left_join_lookup(matchable, hubs, match_key).select(
        "a", col("customer_id").alias("b")
    )

    accounts = variants.groupBy("customer_id").agg(F.sum("count").alias("lines"))
    return with_clusters(accounts, links, cluster_lines=F.sum("lines")).drop("lines")


def aggregate_activity_by_person(lines: DataFrame) -> DataFrame:
    """Aggregate activity from typed order lines per cluster, keyed by its lowest account id."""
    accounts = cluster_accounts(lines).join(
        line_activity(lines, ["customer_id"]), "customer_id"
    )
    sums = [F.sum(name).alias(name) for name in ACTIVITY_COUNTS]
    by_person = accounts.groupBy(col("cluster_id").alias("person_id"))
    return by_person.agg(count("*").alias("account_count"), *sums)

"""Fuzzy matching of accounts in the same postal code with reordered, misspelled or short names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    size,
    struct,
    trim,
    when,
)

from salestrata.functions.names import name_words
from salestrata.identity.clusters import count_name_variants, with_clusters
from salestrata.identity.name_links import (
    MATCH_RULES,
    WHOLE,
    join_endpoint_attribute,
    blocking_key,
    link_names,
)
from salestrata.operators.skew import left_join_lookup
from salestrata.storage.workspace import materialize, materialize_with_stats


def _build_account_links(variants: DataFrame) -> DataFrame:
    """Link accounts to the lowest id with the same name, and those ids across similar names."""
    variants = variants.withColumn("name", blocking_key(col("words")))
    min_account = F.min(
        struct(col("customer_id").alias("account"), "postal_code", "words")
    )
    names = materialize_with_stats(
        variants.groupBy("name")
        .agg(min_account.alias("first"))
        .select("name", "first.*")
    )
    exact_matches = left_join_lookup(
        variants.select("name", "customer_id"), names, ["name"]
    )
    fuzzy_matches = join_endpoint_attribute(
        materialize(link_names(names)), names, "account"
    )
    links = exact_matches.select("account", "customer_id", lit(WHOLE)).union(
        fuzzy_matches.select("a_account", "b_account", "rule")
    )
    return links.toDF("a", "b", "rule").filter(col("a") != col("b"))


def _select_strongest_rules(links: DataFrame) -> DataFrame:
    endpoints = links.select(explode(array("a", "b")).alias("customer_id"), "rule")
    strongest_rule = get(lit(list(MATCH_RULES)), F.min("rule"))
    return endpoints.groupBy("customer_id").agg(strongest_rule.alias("match_rule"))


def _get_most_frequent_names(variants: DataFrame) -> DataFrame:
    """Return each account's most frequent name and total order line count."""
    name_counts = variants.groupBy("customer_id", "customer_name", "named").agg(
        F.sum("count").alias("lines")
    )
    most_frequent = F.min(when(col("named"), struct(-col("lines"), "customer_name")))
    return name_counts.groupBy("customer_id").agg(
        most_frequent["customer_name"].alias("customer_name"),
        F.sum("lines").alias("line_count"),
    )


def match_accounts(lines: DataFrame) -> DataFrame:
    """Return one row for each account that likely belongs to the same person as another account.

    Two accounts match if they have used the same postal code with names that, ignoring case,
    accents, punctuation and word order, are

    - ``same_words``: equal;
    - ``joined``: equal after concatenating two adjacent words;
    - ``misspelled``: one deletion, insertion, substitution or transposition apart. In a word under
      six letters, only the more likely typos count, and never a substituted first or last letter;
    - ``shortened``: equal after abbreviating one word to its initial or a prefix, or dropping one
      of three or more words, provided the short form is unambiguous within that postal code.

    Misspellings only count around a single common spelling, so chains of similar names aren't
    merged. An account with several names or postal codes connects the matches of all of them.
    ``person_id`` is the person's lowest account id, ``customer_name`` is the account's most
    frequent name, and ``match_rule`` is the rule of its strongest link.
    """
    variants = count_name_variants(lines).withColumn(
        "words", name_words(col("customer_name"))
    )
    variants = materialize(variants).withColumn("named", size("words") > 0)
    matchable = variants.filter(col("named") & (trim("postal_code") != ""))
    links = materialize(_build_account_links(matchable).distinct())
    accounts = _get_most_frequent_names(variants).join(
        _select_strongest_rules(links), "customer_id"
    )
    clustered = with_clusters(accounts, links, person_lines=F.sum("line_count"))
    return clustered.select(
        "customer_id",
        "customer_name",
        "match_rule",
        col("cluster_id").alias("person_id"),
        col("cluster_size").alias("person_accounts"),
        "line_count",
        "person_lines",
    )

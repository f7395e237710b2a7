"""Linking of spelling variants of a name within a postal code.

Blocking avoids an all-pairs comparison. Each name yields a few blocking keys, such as the name with
one letter deleted, and names are grouped by key. Each name is then compared only with its block's
representative (the hub), so cost scales with the number of names rather than postal code size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from salestrata.operators.skew import left_join_lookup
from salestrata.storage.workspace import Measured, materialize, materialize_with_stats

# Ordered from strongest to weakest evidence.
MATCH_RULES = ("same_words", "joined", "misspelled", "shortened")
WHOLE, _JOINED, _MISSPELLED, _SHORTENED = range(len(MATCH_RULES))

_MIN_TYPO_WORD_LENGTH = 4
_MIN_PREFIX_LENGTH = 3


def blocking_key(words: Column) -> Column:
    """Hash the row's postal code and the given words, ignoring word order."""
    return xxhash64("postal_code", sort_array(words))


def _generate_blocking_keys(names: DataFrame) -> DataFrame:
    """Generate keys for each name and its joined-word, deleted-letter and shortened variants."""
    words = col("words")
    word = col("word")
    word_index = col("at")
    char_pos = col("cut")
    other_words = concat(
        F.slice(words, word_index + 2, size(words)), F.slice(words, 1, word_index)
    )
    next_word = other_words[0]
    remaining_words = F.slice(other_words, 2, size(words))

    def build_keys(df: DataFrame, rule: int, variant: Column) -> DataFrame:
        return df.select(
            blocking_key(variant).alias("form"), lit(rule).alias("rule"), "name"
        )

    def replace_word(replacement: Column) -> Column:
        return array_append(other_words, replacement)

    word_rows = names.filter(size(words) > 1).select(
        "*", posexplode(words).alias("at", "word")
    )
    char_rows = word_rows.withColumn("cut", explode(sequence(lit(1), length(word))))
    deletion_rows = char_rows.filter(length(word) >= _MIN_TYPO_WORD_LENGTH)
    is_initial = (char_pos == 1) & (length(word) > 1)
    prefix_rows = char_rows.filter(
        is_initial | char_pos.between(_MIN_PREFIX_LENGTH, length(word) - 2)
    )
    key_dfs = [
        build_keys(names, WHOLE, words),
        build_keys(
            word_rows, _JOINED, array_append(remaining_words, concat(word, next_word))
        ),
        build_keys(
            word_rows, _JOINED, array_append(remaining_words, concat(next_word, word))
        ),
        build_keys(
            deletion_rows,
            _MISSPELLED,
            replace_word(overlay(word, lit(""), char_pos, 1)),
        ),
        build_keys(prefix_rows, _SHORTENED, replace_word(left(word, char_pos))),
        build_keys(word_rows.filter(size(words) > 2), _SHORTENED, other_words),
    ]
    return reduce(DataFrame.union, key_dfs)


def _generate_candidate_pairs(names: DataFrame) -> DataFrame:
    """Pair each name ``b`` with the hub ``a`` of each of its blocks, along with the match ``rule``.

    Most blocks contain a single name, so an aggregation on numeric columns alone drops those first.
    """
    keys = materialize(_generate_blocking_keys(names))
    blocks = keys.groupBy("form").agg((F.min("name") != F.max("name")).alias("shared"))
    shared_keys = materialize(
        left_join_lookup(
            keys, materialize_with_stats(blocks.filter("shared")), ["form"]
        ).filter("shared")
    )
    hubs = materialize_with_stats(
        shared_keys.groupBy("form").agg(F.min(struct("rule", "name")).alias("hub"))
    )
    rule, hub_rule = col("rule"), col("hub.rule")
    is_comparable = (hub_rule == WHOLE) | ((hub_rule == rule) & (rule != _SHORTENED))
    pairs = left_join_lookup(shared_keys, hubs, ["form"]).filter(
        is_comparable & (col("name") != col("hub.name"))
    )
    return pairs.groupBy(col("hub.name").alias("a"), col("name").alias("b")).agg(
        F.min("rule").alias("rule")
    )


def join_endpoint_attribute(
    links: DataFrame, name_lookup: Measured, column: str
) -> DataFrame:
    """Add ``a_<column>`` and ``b_<column>`` from a lookup table with one row per ``name``."""
    for endpoint in ("a", "b"):
        values = name_lookup.rows.select("name", column).toDF(
            endpoint, f"{endpoint}_{column}"
        )
        links = left_join_lookup(links, name_lookup.subset(values), [endpoint])
    return links


def _find_typo_pairs(candidates: DataFrame, names: Measured) -> DataFrame:
    """Return the candidate pairs that are one edit apart, flagging likely typos as ``credible``.

    In a short word, a different first or last letter often means a different name: Maria, Mario.
    """
    word_cols = col("a_words"), col("b_words")
    a_diff, b_diff = (
        concat_ws("", array_except(*pair)) for pair in (word_cols, word_cols[::-1])
    )
    edit_distance = levenshtein(a_diff, b_diff, 2)
    max_length = greatest(length(a_diff), length(b_diff))
    is_transposition = (edit_distance == 2) & (
        sort_array(split(a_diff, "")) == sort_array(split(b_diff, ""))
    )
    lengths_differ = length(a_diff) != length(b_diff)
    ends_match = (a_diff.substr(1, 1) == b_diff.substr(1, 1)) & (
        a_diff.substr(-1, 1) == b_diff.substr(-1, 1)
    )
    score = max_length + lengths_differ.cast("int") + ends_match.cast("int")
    is_strong_match = (col("rule") == _JOINED) | is_transposition
    typo_pairs = join_endpoint_attribute(candidates, names, "words").filter(
        is_strong_match | (edit_distance == 1)
    )
    return typo_pairs.select(
        "a", "b", "rule", (is_strong_match | (score >= 6)).alias("credible")
    )


def _filter_star_links(typo_pairs: DataFrame) -> DataFrame:
    """Keep the credible links among names that are all one edit from the same ``centre``.

    Typos form a star graph around the correct spelling. Names that only form a chain, each one edit
    from the next, belong to different people, so all of their links are dropped.
    """
    symmetric_links = typo_pairs.select(col("a").alias("name"), "b").union(
        typo_pairs.select("b", "a")
    )
    degrees = symmetric_links.groupBy("name").agg(
        struct(count("*"), "name").alias("rank")
    )
    ranked_links = join_endpoint_attribute(
        typo_pairs, materialize_with_stats(degrees), "rank"
    )
    endpoint_ranks = ranked_links.select(
        explode(array("a", "b")).alias("name"), "a_rank", "b_rank"
    )
    max_degree_name = F.max(greatest("a_rank", "b_rank"))["name"]
    centres = endpoint_ranks.groupBy("name").agg(max_degree_name.alias("centre"))
    links_with_centres = materialize(
        join_endpoint_attribute(typo_pairs, materialize_with_stats(centres), "centre")
    )
    cross_star_links = links_with_centres.filter(col("a_centre") != col("b_centre"))
    chained_centres = cross_star_links.select(
        explode(array("a_centre", "b_centre")).alias("centre")
    ).distinct()
    credible_links = links_with_centres.filter("credible").select(
        "a", "b", "rule", col("a_centre").alias("centre")
    )
    flagged_links = left_join_lookup(
        credible_links,
        materialize_with_stats(chained_centres.withColumn("chained", lit(True))),
        ["centre"],
    )
    return flagged_links.filter(col("chained").isNull())


def _link_unambiguous_abbreviations(
    candidates: DataFrame, star_links: DataFrame
) -> DataFrame:
    """Link abbreviated names that expand to exactly one full name, allowing for spelling variants.

    For example, "J. Doe" links to "Jane Doe" unless there is also a "John Doe".
    """
    members = star_links.select(
        explode(array("a", "b")).alias("name"), "centre"
    ).distinct()
    links_with_centres = join_endpoint_attribute(
        candidates, materialize_with_stats(members), "centre"
    )
    short_name = coalesce("a_centre", "a")
    full_name = coalesce("b_centre", "b")
    expansions = links_with_centres.groupBy(short_name).agg(
        F.min(struct("a", "b", "rule")).alias("link"),
        (F.min(full_name) == F.max(full_name)).alias("sole"),
    )
    return expansions.filter("sole").select("link.*")


def link_names(names: Measured) -> DataFrame:
    """Build links (``a``, ``b``, ``rule``) from rows of ``name``, ``postal_code`` and ``words``."""
    candidates = materialize(_generate_candidate_pairs(names.rows))
    is_shortened = col("rule") == _SHORTENED
    star_links = _filter_star_links(
        materialize(_find_typo_pairs(candidates.filter(~is_shortened), names))
    )
    abbreviation_links = _link_unambiguous_abbreviations(
        candidates.filter(is_shortened), star_links
    )
    return star_links.select(abbreviation_links.columns).union(abbreviation_links)

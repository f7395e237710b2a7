"""Test entity resolution of customer accounts by fuzzy matching. All names are synthetic."""

import random
import string
from itertools import accumulate

from pyspark.sql.functions import col, collect_list, sort_array

from salestrata.identity.fuzzy import match_accounts
from salestrata.sources.inputs import InputReader
from tests.helpers import assert_same_rows, make_df, collect_tuples

LINES_SCHEMA = "customer_id string, customer_name string, postal_code string"


def test_match_rules_link_variants_and_exclude_near_misses(spark):
    lines = [
        ("a1", "Marit Oakley", "1"),
        ("a2", "OAKLEY,  Márit", "1"),
        ("a3", "Marit Oakely", "1"),
        ("a4", "M. Oakley", "1"),
        ("moved", "Marit Oakley", "2"),
        ("relative", "Henrik Oakley", "1"),
        ("b1", "Ines Maria Thorne", "3"),
        ("b2", "Ines Thorne", "3"),
        ("either twin", "J. Fenwick", "4"),
        ("one twin", "Jonas Fenwick", "4"),
        ("other twin", "Judith Fenwick", "4"),
        ("short", "Tim Ash", "5"),
        ("other short", "Tom Ash", "5"),
        *[
            (f"nameless {n}", name, "6")
            for n, name in enumerate([None, None, "", " . "])
        ],
        *[
            (f"homeless {n}", "Lena Marsh", postal_code)
            for n, postal_code in enumerate([None, None, " ", " "])
        ],
        (None, "Marit Oakley", "1"),
    ]
    matches_df = match_accounts(make_df(spark, LINES_SCHEMA, lines))
    expected = [
        ("a1", "a1", 4, "same_words"),
        ("a2", "a1", 4, "same_words"),
        ("a3", "a1", 4, "misspelled"),
        ("a4", "a1", 4, "shortened"),
        ("b1", "b1", 2, "shortened"),
        ("b2", "b1", 2, "shortened"),
    ]
    actual_df = matches_df.select(
        "customer_id", "person_id", "person_accounts", "match_rule"
    )
    assert_same_rows(actual_df, expected)


def resolve_customer_groups(spark, lines) -> list[list[str]]:
    by_person = match_accounts(make_df(spark, LINES_SCHEMA, lines)).groupBy("person_id")
    return sorted(
        ids
        for _, ids in collect_tuples(
            by_person.agg(sort_array(collect_list("customer_id")))
        )
    )


def test_matches_variants_of_one_name_but_not_chains_of_similar_names(spark):
    expected_groups = [
        ["Chris Lane", "Christopher Lane"],
        ["J. Smith", "Jhon Smith", "John Smith", "John Smyth"],
        ["Mary Ann Cole", "MaryAnn Cole"],
    ]
    chained_names = [
        f"{first} Lopez" for first in ["Maria", "Mario", "Marco", "Marcy", "Darcy"]
    ]
    chained_names += [
        f"{first} Vale" for first in ["Marina", "Marino", "Martino", "Martins"]
    ]
    names = [*chained_names, *(name for group in expected_groups for name in group)]
    assert (
        resolve_customer_groups(spark, [(name, name, "1") for name in names])
        == expected_groups
    )


def test_precision_and_recall_on_realistic_names(spark, data_root):
    rng = random.Random(5)
    forms_df = InputReader(spark, str(data_root / "sf0.01")).forms()
    two_word_names_df = forms_df.filter(
        col("customer_name").rlike(r"\A\p{L}{4,} \p{L}{4,}\z")
    )
    name_rows = sorted(collect_tuples(two_word_names_df.select("customer_name")))
    first_name_by_last = dict(reversed(name.lower().split()) for (name,) in name_rows)

    def substitute_char(word: str, pos: int) -> str:
        return f"{word[:pos]}w{word[pos + 1 :]}"

    def make_name_variant(first: str, last: str) -> str:
        word, other_word = rng.sample([first, last], 2)
        pos = rng.randrange(1, len(word) - 1)
        typos = [
            word[:pos] + word[pos + 1 :],
            word[:pos] + word[pos - 1 :],
            substitute_char(word, pos),
        ]
        typos.append(word[:pos] + word[pos + 1] + word[pos] + word[pos + 2 :])
        abbreviations = [
            f"{first[0]}. {last}",
            f"{first[: max(len(first) - 2, 3)]} {last}",
        ]
        return rng.choice(
            [*(f"{typo} {other_word}" for typo in typos), *abbreviations, first + last]
        )

    lines, expected_groups = [], []
    for n, (last, first) in enumerate(first_name_by_last.items()):
        postal_code = str(n % 100)
        lines.append((f"{n}", f"{first} {last}", postal_code))
        if n % 3 == 0:
            lines.append((f"{n} again", make_name_variant(first, last), postal_code))
            expected_groups.append([f"{n}", f"{n} again"])
        elif n % 3 == 1:
            lines.append((f"{n} namesake", f"{first} {last}", f"far {n}"))
            lines.append((f"{n} relative", f"Wenzel {last}", postal_code))
        elif n % 9 == 2:
            name_chain = accumulate(range(1, 4), substitute_char, initial=first)
            lines += [
                (f"{n} {name}", f"{name} {last}", postal_code)
                for name in list(name_chain)[1:]
            ]
    actual_groups = resolve_customer_groups(spark, lines)
    true_positives = sum(group in expected_groups for group in actual_groups)
    assert (
        true_positives >= 0.98 * len(actual_groups)
        and true_positives >= 0.95 * len(expected_groups) > 100
    )


def test_finds_injected_duplicates_in_one_large_postal_code(spark):
    rng = random.Random(4)

    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def make_name_variant(first: str, last: str) -> str:
        pos = rng.randrange(len(last) - 1)
        return rng.choice(
            [
                f"{last}, {first}",
                f"{first[0]}. {last}",
                f"{first} {last[:pos]}{last[pos + 1 :]}",
                f"{first} {last[:pos]}x{last[pos:]}",
                f"{first} {last[:pos]}x{last[pos + 1 :]}",
                f"{first} {last[:pos]}{last[pos + 1]}{last[pos]}{last[pos + 2 :]}",
            ]
        )

    names = [(generate_word(), generate_word()) for _ in range(3000)]
    lines = [(f"{n}", " ".join(name), "1") for n, name in enumerate(names)]
    lines += [
        (f"{n} again", make_name_variant(*name), "1")
        for n, name in enumerate(names[:500])
    ]
    matches_df = match_accounts(make_df(spark, LINES_SCHEMA, lines))
    groups = collect_tuples(
        matches_df.groupBy("person_id").agg(sort_array(collect_list("customer_id")))
    )
    assert dict(groups) == {f"{n}": [f"{n}", f"{n} again"] for n in range(500)}

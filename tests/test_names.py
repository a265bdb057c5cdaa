"""Test graph algorithms, name similarity and keyword set cover against brute-force implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest

from tallyhouse.operators import similarity
from tallyhouse.operators.categories import categorize
from tallyhouse.operators.counterparties import (
    resolve_counterparty_entities,
    propagate_categories,
)
from tallyhouse.queries import names
from tallyhouse.queries.rules import greedy_keyword_cover
from tests.support import (
    to_multiset,
    make_booking,
    compute_labelled_rows,
    ledger,
    rules,
    read_stored_rows,
    values,
)


def make_linked_bookings(counterparties):
    """Build bookings in which each counterparty shares an IBAN with the next."""
    return [
        make_booking(counterparty=name, iban=f"X{i + offset}")
        for i, name in enumerate(counterparties)
        for offset in (0, 1)
    ]


def most_frequent(counts):
    return min(counts, key=lambda item: (-counts[item], item))


def test_long_chain_of_renames_resolves_to_one_entity(spark):
    linked_names = random.Random(1).sample([f"name {i:03}" for i in range(200)], 200)
    unrelated_bookings = [
        make_booking(counterparty="a", creditor_id="X1", iban=""),
        make_booking(counterparty="b", iban=""),
        make_booking(iban="X1", creditor_id="X1"),
    ]
    entities_df = resolve_counterparty_entities(
        ledger(spark, *make_linked_bookings(linked_names), *unrelated_bookings)
    )
    assert Counter(
        values(entities_df, "entity", "entity_names", "entity_bookings")
    ) == {
        ("a", 1, 1): 1,
        ("b", 1, 1): 1,
        ("name 000", 200, 400): 200,
    }


def test_propagation_uses_nearest_source_and_breaks_ties_alphabetically(spark):
    bookings_df = ledger(
        spark,
        *make_linked_bookings(["Zoo", "p", "q", "r", "s", "t", "Art"]),
        make_booking(counterparty="alone"),
    )
    suggestions_df = propagate_categories(
        categorize(bookings_df, rules(spark, {"Z": ["Zoo"], "A": ["Art"]}))
    )
    expected = {
        ("p", "Z", 1),
        ("q", "Z", 2),
        ("r", "A", 3),
        ("s", "A", 2),
        ("t", "A", 1),
    }
    assert (
        set(values(suggestions_df, "counterparty", "suggested_category", "hops"))
        == expected
    )


def test_propagation_has_no_hop_limit(spark):
    bookings_df = ledger(
        spark, *make_linked_bookings(["Zoo", *(f"name {i:02}" for i in range(1, 26))])
    )
    suggestions_df = propagate_categories(
        categorize(bookings_df, rules(spark, {"Z": ["Zoo"]}))
    )
    assert set(values(suggestions_df, "counterparty", "hops")) == {
        (f"name {i:02}", i) for i in range(1, 26)
    }


def test_propagation_matches_breadth_first_search(spark, data_dir):
    rows = [
        row
        for row in compute_labelled_rows(data_dir)
        if row["counterparty"] is not None
    ]
    identifiers_by_node = defaultdict(set)
    nodes_by_identifier = defaultdict(set)
    category_counts = defaultdict(Counter)
    for row in rows:
        node = row["sub_account"], row["counterparty"]
        if row["category"] != "no cat.":
            category_counts[node][row["category"]] += 1
        for identifier in (
            (row["sub_account"], column, row[column])
            for column in ("iban", "creditor_id")
            if row[column]
        ):
            identifiers_by_node[node].add(identifier)
            nodes_by_identifier[identifier].add(node)

    expected = []
    for row in (row for row in rows if row["category"] == "no cat."):
        node = row["sub_account"], row["counterparty"]
        visited, frontier, hops = {node}, {node}, 0
        while frontier and not frontier & category_counts.keys():
            frontier = {
                neighbor
                for current in frontier
                for identifier in identifiers_by_node[current]
                for neighbor in nodes_by_identifier[identifier]
            } - visited
            visited, hops = visited | frontier, hops + 1
        if frontier:
            label = min(
                most_frequent(category_counts[source])
                for source in frontier & category_counts.keys()
            )
            expected.append((row["booking_id"], *node, label, hops))
    assert expected
    assert to_multiset(
        names.category_propagation(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_keyword_cover_matches_reference_greedy_set_cover(spark, data_dir):
    uncategorized_token_sets = defaultdict(list)
    for row in compute_labelled_rows(data_dir):
        if row["category"] == "no cat.":
            text = f"{row['counterparty'] or ''} {row['purpose'] or ''}"
            tokens = (
                "".join(chars)
                for is_letter, chars in groupby(text, str.isalpha)
                if is_letter
            )
            uncategorized_token_sets[row["sub_account"]].append(
                {token for token in tokens if len(token) >= 4}
            )

    expected = []
    for sub_account, uncovered in uncategorized_token_sets.items():
        for rank in range(1, 11):
            if counts := Counter(
                token for token_set in uncovered for token in token_set
            ):
                keyword = most_frequent(counts)
                uncovered = [
                    token_set for token_set in uncovered if keyword not in token_set
                ]
                expected.append(
                    (sub_account, rank, keyword, counts[keyword], len(uncovered))
                )
    assert to_multiset(greedy_keyword_cover(spark, data_dir).collect()) == to_multiset(
        expected
    )


def compute_similar_pairs(raw_names):
    normalized_names = sorted(
        {re.sub(r"[\W_]+", " ", name.lower()).strip() for name in raw_names if name}
    )
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in normalized_names
        if len(name) >= 3
    }
    pairs = []
    for (name_a, trigrams_a), (name_b, trigrams_b) in combinations(trigrams.items(), 2):
        intersection_size = len(trigrams_a & trigrams_b)
        union_size = len(trigrams_a) + len(trigrams_b) - intersection_size
        if intersection_size * 5 >= union_size * 4:
            pairs.append((name_a, name_b, intersection_size / union_size))
    return to_multiset(pairs)


def test_all_similar_names_are_found(spark, data_dir):
    expected = compute_similar_pairs(
        row["counterparty"] for row in read_stored_rows(data_dir, "ledger_bookings")
    )
    assert expected
    assert (
        to_multiset(names.similar_counterparty_names(spark, data_dir).collect())
        == expected
    )


@pytest.mark.parametrize("crowded", [1, 20])
def test_splitting_and_tiling_skewed_buckets_preserves_all_pairs(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", crowded)
    monkeypatch.setattr(similarity, "TILE_NAMES", 5)
    rng = random.Random(2)
    raw_names = [
        "".join(rng.choices("aab𐐨-", k=rng.randrange(25))) for _ in range(400)
    ] + ["aaa", "AAAA", None]
    pairs_df = similarity.find_similar_names(
        ledger(spark, *(make_booking(counterparty=name) for name in raw_names))
    )
    assert to_multiset(pairs_df.collect()) == compute_similar_pairs(raw_names)


def test_false_positive_candidate_pairs_are_pruned_before_materialization(
    spark, monkeypatch
):
    materialized_dfs = []
    original_materialized = similarity.materialized

    def spy_materialized(*args):
        materialized_dfs.append(original_materialized(*args))
        return materialized_dfs[-1]

    monkeypatch.setattr(similarity, "materialized", spy_materialized)
    rng = random.Random(5)
    syllables = ["".join(rng.choices("abcdefghiklmnoprstu", k=3)) for _ in range(12)]
    raw_names = ["".join(rng.sample(syllables, 6)) for _ in range(600)]
    pairs_df = similarity.find_similar_names(
        ledger(spark, *(make_booking(counterparty=name) for name in raw_names))
    )
    assert to_multiset(pairs_df.collect()) == compute_similar_pairs(raw_names)
    assert materialized_dfs[-1].count() < len(raw_names)

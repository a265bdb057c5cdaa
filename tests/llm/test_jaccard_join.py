"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tallyhouse.operators import skew
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose, words
from tests.support import to_multiset


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def brute_force_groups(texts, width, threshold):
    shingle_sets, groups = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        if intersection_size and Fraction(
            intersection_size, len(shingle_sets[left] | shingle_sets[right])
        ) >= Fraction(str(threshold)):
            min_group, max_group = sorted((groups[left], groups[right]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group)
        for doc_id, group in enumerate(groups)
    ]


def make_near_duplicate_texts(seed):
    """Generate chains of edited texts of varying length, with similarities above and below any threshold."""
    rng = random.Random(seed)
    texts = [None, "", " ", "A", "a", "a b", "É", "é", "a\x0bb", "a\xa0b"]
    for cluster_id in range(60):
        variants = [words(cluster_id, rng.choice((3, 12, 25, 40, 62, 90, 140, 400)))]
        for _ in range(rng.randrange(8)):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + len(edited) // 40)):
                position = rng.choice((0, len(edited), rng.randint(0, len(edited))))
                edited[position : position + rng.randrange(4)] = words(
                    rng.randrange(5) + 99, rng.randrange(4)
                )
            variants.append(edited)
        texts += [
            " ".join(variant) + rng.choice(("", "", " all rights are reserved here"))
            for variant in variants
        ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (1, 0.55)])
def test_components_match_brute_force(spark, width, threshold):
    texts = (
        make_near_duplicate_texts(width)
        + [prose("edge", size) for size in (11, 12)]
        + [prose("miss", size) for size in (10, 11)]
    )
    components_df = jaccard_components(
        make_documents_df(spark, enumerate(texts)), width, threshold
    )
    assert to_multiset(components_df.collect()) == to_multiset(
        brute_force_groups(texts, width, threshold)
    )


def test_components_match_brute_force_without_centre_pairs(spark, monkeypatch):
    original_pairs_with_centres = jaccard_join._pairs_with_centres
    monkeypatch.setattr(
        jaccard_join,
        "_pairs_with_centres",
        lambda members: original_pairs_with_centres(members).limit(0),
    )
    texts = make_near_duplicate_texts(5)
    assert to_multiset(
        jaccard_components(make_documents_df(spark, enumerate(texts))).collect()
    ) == to_multiset(brute_force_groups(texts, 5, 0.8))


def test_components_match_brute_force_with_zero_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    texts = make_near_duplicate_texts(7)
    assert to_multiset(
        jaccard_components(make_documents_df(spark, enumerate(texts))).collect()
    ) == to_multiset(brute_force_groups(texts, 5, 0.8))


def test_deduplicates_large_component_without_comparing_all_pairs(
    spark, monkeypatch, written_plans
):
    pair_counts = []
    original_verified = jaccard_join._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    base_words = words("base", 200)
    near_duplicates = [
        (i, " ".join([*base_words[: i % 200], f"edit{i}", *base_words[i % 200 + 1 :]]))
        for i in range(1_000)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *near_duplicates,
            *[(None, " ".join(base_words))] * 500,
            *EDGE_CASE_ROWS,
            (9001, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_multiset([near_duplicates[0], *set(EDGE_CASE_ROWS), (9001, None)])
    assert sum(pair_counts) < 5_000


def test_empty_input_has_no_components(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []

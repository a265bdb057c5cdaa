"""Test spaced-seed matching against a brute-force comparison of every alignment."""

import random
import re

import pyarrow as pa
import pytest

from tallyhouse.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, make_df, prose, words
from tests.support import to_multiset, values


def make_benchmark_df(spark, rows):
    return make_df(spark, list(rows), item_id=pa.int64(), text=pa.string())


def overlaps(text, item):
    doc_words = re.findall(r"\w+", text.lower())
    item_words = re.findall(r"\w+", item.lower())
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i + offset < len(doc_words) and doc_words[i + offset] == word
            for i, word in enumerate(item_words)
        ]
        if len(item_words) >= 7 and any(
            sum(matches[i : i + 16]) >= min(12, len(item_words))
            for i in range(len(item_words))
        ):
            return True
    return False


def test_overlaps_match_brute_force(spark, written_plans):
    rng = random.Random(4)
    items = [
        words(seed, size) for seed, size in enumerate((6, 7, 11, 13, 16, 18, 24, 40))
    ]

    def make_leaked_text(seed):
        passage = rng.choice(items)[rng.choice((0, 0, 3)) :]
        perturbed = [
            word if rng.random() > seed % 5 / 10 else "other" for word in passage
        ]
        return ", ".join(
            words(-seed, rng.randrange(4))
            + perturbed
            + words(-seed - 1, rng.randrange(4))
        ).title()

    texts, items = [make_leaked_text(seed) for seed in range(10, 410)], [
        " ".join(item) for item in items
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id in range(8)
        if overlaps(text, items[item_id])
    ]
    assert 100 < len(expected) < 300
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert values(overlaps_df, "doc_id", "item_id") == expected
    assert not any("Python" in plan or "MapInArrow" in plan for plan in written_plans)


def test_keeps_edge_case_rows_and_detects_contamination_at_end_of_long_text(spark):
    item = prose("item", 20)
    contaminated_rows = [
        (1, prose("before", 20_000) + " " + item),
        (None, item),
        (9005, item),
        (2, item),
        (2, item),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (2, None), (None, "")]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and to_multiset(
        clean_df.select("doc_id", "text").collect()
    ) == to_multiset(EDGE_CASE_ROWS)
    expected = [(doc_id, False, 0, 0) for doc_id, _ in EDGE_CASE_ROWS] + [
        (doc_id, True, 1, 20) for doc_id, _ in contaminated_rows
    ]
    assert to_multiset(
        flag_contaminated(docs_df, benchmark_df).collect()
    ) == to_multiset(expected)


def test_empty_inputs_have_no_overlaps(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, prose(1, 20))])
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask fits"):
        SpacedSeeds(masks=("111111",))


def test_duplicate_rows_report_overlap_once(spark):
    item = prose("item", 20)
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, [(1, f"Quiz: {item}")] * 3),
        make_benchmark_df(spark, [(7, item)] * 2),
    )
    assert [tuple(row) for row in overlaps_df.collect()] == [(1, 7, 1, 21, 20)]

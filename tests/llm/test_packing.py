"""Tests for histogram-based sequence packing, checked against a per-piece best-fit decreasing reference."""

from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_slots,
    tokenize_into_pieces,
)
from tallyhouse.llm.tokenization import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import to_multiset


def best_fit_fills(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_packing_plan_matches_best_fit_decreasing(histogram):
    sequence_lengths = Counter()
    next_ranks = Counter()
    for run in plan_slots(histogram, 20):
        assert run.first_rank == next_ranks[run.length]
        next_ranks[run.length] += run.n_slots
        for sequence_id in range(
            run.first_sequence, run.first_sequence + run.n_slots // run.per_sequence
        ):
            assert sequence_lengths[sequence_id] == run.first_offset
            sequence_lengths[sequence_id] += run.per_sequence * run.length
    assert sorted(sequence_lengths.values()) == best_fit_fills(
        Counter(histogram).elements(), 20
    )
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


def test_packing_plan_has_bounded_size_and_rejects_oversized_pieces():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 10_000
    )
    with pytest.raises(ValueError, match="length from 1 to 8"):
        plan_slots({9: 1}, 8)


def test_packs_all_token_ids_at_correct_offsets(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = EDGE_CASE_ROWS + [(i, prose(i, i)) for i in range(80)]
    rows += [(100, " a" * 255), (101, " a" * 256), (102, " a" * 511)]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % 256 or 256, len(ids), 256)]
        expected += [
            (doc_id, i, starts[i], piece.tobytes())
            for i, piece in enumerate(np.split(ids, starts[1:]))
        ]

    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, rows), path, 256, end_id=0), 256
    )
    pieces = packed_df.sort("offset").collect()
    sequences = defaultdict(bytes)
    assert to_multiset(
        (row.doc_id, row.piece, row.start, bytes(row.ids)) for row in pieces
    ) == to_multiset(expected)
    for row in pieces:
        assert len(sequences[row.sequence_id]) == 4 * row.offset
        sequences[row.sequence_id] += row.ids
    assert sorted(len(ids) // 4 for ids in sequences.values()) == best_fit_fills(
        [row.length for row in pieces], 256
    )
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_equal_length_pieces_are_ranked_without_partition_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pieces = spark.range(30_000).select(
        *(lit(3).alias(name) for name in ("length", "row", "bucket", "offset"))
    )
    rows = pack_pieces(pieces, 10).withColumn("task", spark_partition_id()).collect()
    assert {(row.sequence_id, row.offset) for row in rows} == {
        (i, offset) for i in range(10_000) for offset in (0, 3, 6)
    }
    assert max(Counter(row.task for row in rows).values()) < 7_000


def test_empty_input_yields_no_sequences(spark):
    pieces = tokenize_into_pieces(
        make_documents_df(spark, []),
        get_tokenizer_path("byte_bpe_50k.json"),
        8,
        end_id=0,
    )
    assert pack_pieces(pieces, 8).collect() == []


def test_packing_does_not_start_python_workers(spark):
    pieces = spark.range(9).selectExpr("id AS doc_id", "id % 4 + 1 AS length")
    with mock.patch.object(
        spark.sparkContext, "parallelize", side_effect=AssertionError
    ):
        assert pack_pieces(pieces, 4).count() == 9

"""Pack documents into training sequences with little padding and no unnecessary splits.

Best-fit decreasing bin packing runs on the histogram of piece lengths, which has at most ``capacity``
rows regardless of corpus size. It allocates runs of slots for each length, and each piece is assigned
to a slot by its rank among the pieces of that length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import expand_runs, map_batches
from tallyhouse.llm.tokenization import ids_as_binary, broadcast_tokenizer
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.scratch import materialized

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


class SlotRun(NamedTuple):
    """Slots for ``n_slots`` equal-length pieces in consecutive sequences, ``per_sequence`` adjacent slots in each."""

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit) for each piece.
    ``end_id`` is appended to every document, so a null or empty text yields only that token. Only documents
    longer than ``capacity`` are split, and all pieces except the first are full. Rows are processed
    independently, including those with a null or duplicate id. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ids, sizes = tokenizer.value.encoder.encode(batch["text"], end_id)
            n_pieces = -(-sizes // capacity)
            row_idx = np.repeat(np.arange(len(sizes)), n_pieces)
            piece_idx = expand_runs(np.zeros_like(sizes), n_pieces)
            ends = sizes[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            columns = (
                batch["doc_id"].take(row_idx),
                piece_idx,
                ends - lengths,
                lengths,
                ids_as_binary(ids, lengths),
            )
            yield dict(zip(_PIECES_SCHEMA.names, columns))

    return map_batches(
        docs.select("doc_id", "text"), tokenize_and_split, _PIECES_SCHEMA
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Compute a best-fit decreasing packing plan, processing equally filled sequences as one group.

    Each length creates at most two new groups of sequences, and a sequence holds at most
    ``sqrt(2 * capacity)`` distinct lengths, so the plan size is bounded by the capacity alone.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    # Each group is (free space, first sequence, sequence count). Start with one empty sequence per piece.
    groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            n_used = min(n_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotRun(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(
                    groups, (free_space, first_sequence + n_used, n_sequences - n_used)
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` based on each row's ``length``. Other columns pass through.

    Sequences are numbered and filled from 0 without gaps. Pieces of equal length, including duplicate
    rows, are assigned to that length's slots in arbitrary order. The n pieces of each length are ranked
    in sqrt(n) hash buckets to avoid skew when one length is very common.
    """
    spark = pieces.sparkSession
    rows = pieces.select(struct("*").alias("row"), col("length").cast("long"))
    indexed = materialized(rows.withColumn("serial", monotonically_increasing_id()))
    histogram = dict(indexed.groupBy("length").count().take(capacity + 1))
    # Use Arrow: passing Python objects would start a second worker pool that then sits idle on every executor.
    runs = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRun._fields)
    )
    plan = spark.createDataFrame(pa.table(dict(zip(SlotRun._fields, runs.T))))

    n_buckets = lit(
        np.sqrt([histogram.get(length, 1) for length in range(capacity + 1)]).astype(
            np.int64
        )
    )
    bucketed = indexed.withColumn(
        "bucket", pmod(xxhash64("serial"), get(n_buckets, col("length").cast("int")))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", rank_offset.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "bucket").orderBy("serial")) - 1
    )
    ranked = bucketed.withColumn("in_bucket", rank_in_bucket).join(
        broadcast_if_small(bucket_offsets), ["length", "bucket"]
    )

    slot = col("earlier") + col("in_bucket") - col("first_rank")
    assigned = ranked.join(broadcast(plan), "length").where(
        (slot >= 0) & (slot < col("n_slots"))
    )
    packed_row = (
        col("row")
        .withField(
            "sequence_id",
            col("first_sequence") + call_function("div", slot, col("per_sequence")),
        )
        .withField(
            "offset", col("first_offset") + slot % col("per_sequence") * col("length")
        )
    )
    return assigned.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    columns = (
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
    return packed.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)

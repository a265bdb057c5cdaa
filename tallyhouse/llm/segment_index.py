"""Pigeonhole index for the set similarity join (based on Deng, Li, Wen and Feng, VLDB 2015).

The hash range is partitioned into segments, identically for all sets in a size band. If two sets differ in
at most ``d`` shingles, and the segments are assigned levels of 0, 1 or 2 that sum to ``d + 1``, then in some
segment they differ in fewer shingles than its level. Level 1 probes for equal subsets, and level 2
also for subsets that are equal after one deletion. Each set picks the levels with the shortest posting lists.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.shingles import Placement, SizeBands, shingle_hashes
from tallyhouse.operators.skew import join_summary

_SKETCH_WORDS = 8
_KEY_TYPE = pa.struct(
    {"no_id": pa.bool_(), "doc_id": pa.int64(), "text_hash": pa.int64()}
)
_PLACEMENT_TYPE = pa.struct(
    {"holder": pa.int64(), "n_segments": pa.int64(), "differences": pa.int64()}
)
_PROFILES_SCHEMA = pa.schema(
    {
        "key": _KEY_TYPE,
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "placements": pa.list_(_PLACEMENT_TYPE),
    }
)
_POSTINGS_SCHEMA = pa.schema(
    {"signature": pa.int64(), "segment": pa.int32(), "set_id": pa.int64()}
    | {"is_guest": pa.bool_(), "deleted": pa.bool_()}
)


def _runs_to_columns(names: list[str], runs: list[tuple]) -> Iterator[dict]:
    """Concatenate runs of rows into columns. Each run starts with an array; scalars are repeated to its length."""
    if runs:
        lengths = [len(run[0]) for run in runs]
        columns = (
            np.concatenate(parts) if np.ndim(parts[0]) else np.repeat(parts, lengths)
            for parts in zip(*runs)
        )
        yield dict(zip(names, columns))


def _compute_holder_id(hashes: np.ndarray, placement: Placement) -> int:
    """Hash a set and its band into an id shared by all duplicates of the set."""
    return xxhash.xxh3_64_intdigest(hashes, seed=placement.band) >> 1


class SegmentIndex:
    """Builds index postings and lookups from texts, for shingles of ``width`` words and a similarity threshold."""

    def __init__(self, width: int, threshold: Fraction):
        self.width = width
        self.threshold = threshold
        self.bands = SizeBands(threshold)

    def profiles(self, texts: DataFrame) -> DataFrame:
        """Return the shingle set ``size``, 128-bit ``fingerprint`` and ``placements`` for each ``key`` and ``text``."""

        def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                sets = list(shingle_hashes(batch["text"], self.width))
                yield {
                    "key": batch["key"].cast(_KEY_TYPE),
                    "size": list(map(len, sets)),
                    "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
                    "placements": [
                        [
                            (_compute_holder_id(hashes, p), p.n_segments, p.differences)
                            for p in self.bands.placements(len(hashes))
                        ]
                        for hashes in sets
                    ],
                }

        return map_batches(texts, compute_profiles, _PROFILES_SCHEMA)

    def contenders(self, texts: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Return ``key``, ``fingerprint`` and ``size`` for the ``distinct_sets`` that may have a match.

        A set with more unique subsets than allowed differences can assign level 1 to those, which yields
        no candidates. This prunes most sets in one aggregation, before any deletions are indexed.
        """
        schema = pa.schema({"signature": pa.int64(), "holder": pa.int64()})

        def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                runs = []
                for hashes in shingle_hashes(batch["text"], self.width):
                    for placement in self.bands.placements(len(hashes)):
                        signatures = placement.signatures(
                            hashes, placement.segments(hashes)
                        )
                        runs.append(
                            (
                                signatures.view(np.int64),
                                _compute_holder_id(hashes, placement),
                            )
                        )
                yield from _runs_to_columns(schema.names, runs)

        by_signature = map_batches(
            texts.select("text"), compute_signatures, schema
        ).groupBy("signature")
        holder_bounds = by_signature.agg(
            F.min("holder").alias("holder"), F.max("holder").alias("last_holder")
        )
        unique_counts = (
            holder_bounds.where(col("holder") == col("last_holder"))
            .groupBy("holder")
            .count()
        )

        # On a holder id collision, the sets' shared subset counts are summed, which can only add false positives.
        placements = distinct_sets.select(
            struct("key", "fingerprint", "size").alias("class"), inline("placements")
        )
        holder_stats = placements.groupBy("holder").agg(
            collect_list("class").alias("classes"),
            F.sum("n_segments").alias("n_segments"),
            F.min(col("n_segments") - col("differences")).alias("must_share"),
        )
        n_shared = col("n_segments") - coalesce("count", lit(0))
        candidates = holder_stats.join(unique_counts, "holder", "left").where(
            n_shared >= col("must_share")
        )
        return candidates.select(inline("classes")).distinct()

    def reaches(self, sets: DataFrame) -> DataFrame:
        """Return ``set_id``, ``size``, ``private`` (the number of shingles unique to the set) and ``reach``.

        Unique shingles cannot be in any intersection, which caps the size of a matching set at ``reach``.
        """
        schema = pa.schema({"shingle": pa.int64(), "set_id": pa.int64()})

        def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                sets = (
                    hashes.view(np.int64)
                    for hashes in shingle_hashes(batch["text"], self.width)
                )
                yield from _runs_to_columns(
                    schema.names, list(zip(sets, batch["set_id"].to_pylist()))
                )

        shingles = map_batches(sets.select("set_id", "text"), explode_shingles, schema)
        shingle_counts = shingles.groupBy("shingle").agg(
            F.min("set_id").alias("set_id"), count("*").alias("holders")
        )
        unique_counts = (
            shingle_counts.where(col("holders") == 1).groupBy("set_id").count()
        )
        size = col("size")
        n_unique = coalesce("count", lit(0))
        max_match_size = _floor_multiply(size - n_unique, 1 + 1 / self.threshold) - size
        return sets.join(unique_counts, "set_id", "left").select(
            "set_id", size, n_unique.alias("private"), max_match_size.alias("reach")
        )

    def sketches(self, sets: DataFrame) -> DataFrame:
        """Return ``set_id`` and ``sketch``, a bitmap of the parity of the shingle count in each of 512 hash buckets."""
        schema = pa.schema({"set_id": pa.int64(), "sketch": pa.list_(pa.int64())})

        def build_sketch(hashes: np.ndarray) -> np.ndarray:
            counts = np.bincount(
                hashes.view(np.int64) % (64 * _SKETCH_WORDS),
                minlength=64 * _SKETCH_WORDS,
            )
            return np.packbits(counts & 1).view(np.int64)

        def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                sketches = map(build_sketch, shingle_hashes(batch["text"], self.width))
                yield {"set_id": batch["set_id"], "sketch": list(sketches)}

        return map_batches(sets.select("set_id", "text"), compute_sketches, schema)

    def max_differences(self, total_size: Column) -> Column:
        """Return the maximum symmetric difference size of two similar sets whose sizes sum to ``total_size``."""
        return _floor_multiply(total_size, (1 - self.threshold) / (1 + self.threshold))

    def _postings(self, sets: DataFrame, with_deletions: bool) -> DataFrame:
        def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                runs = []
                for hashes, set_id in zip(
                    shingle_hashes(batch["text"], self.width),
                    batch["set_id"].to_pylist(),
                ):
                    for placement in self.bands.placements(len(hashes)):
                        segments = placement.segments(hashes)
                        signatures = placement.signatures(hashes, segments)
                        runs.append(
                            (
                                signatures.view(np.int64),
                                np.arange(len(signatures)),
                                set_id,
                                placement.is_guest,
                                False,
                            )
                        )
                        if with_deletions:
                            deletion_signatures = (signatures[segments] - hashes).view(
                                np.int64
                            )
                            runs.append(
                                (
                                    deletion_signatures,
                                    segments,
                                    set_id,
                                    placement.is_guest,
                                    True,
                                )
                            )
                yield from _runs_to_columns(_POSTINGS_SCHEMA.names, runs)

        return map_batches(
            sets.select("set_id", "text"), build_postings, _POSTINGS_SCHEMA
        )

    def postings(self, sets: DataFrame) -> DataFrame:
        """Return postings for all segment subsets, and for one-deletion neighbours (``deleted``) that equal one of them.

        ``n_subsets`` is the number of sets that have the ``signature`` without a deletion.
        """
        subset_counts = (
            self._postings(sets, False)
            .groupBy("signature")
            .agg(count("*").alias("n_subsets"))
        )
        return join_summary(self._postings(sets, True), subset_counts, ["signature"])

    def lookups(self, postings: DataFrame, size_bounds: DataFrame) -> DataFrame:
        """Select the posting lists (``signature``, ``deleted``) each set probes for all matches of equal or larger size."""
        size = col("size")
        max_match_size = col("reach")
        deleted = col("deleted")
        deletion_counts = (
            postings.where(deleted)
            .groupBy("signature")
            .agg(count("*").alias("n_deletions"))
        )
        primary_postings = join_summary(
            postings.where(~col("is_guest")), deletion_counts, ["signature"], "left"
        )

        def make_probe(level: int, probe_deletions: bool, cost: Column) -> Column:
            return struct(
                lit(level).alias("level"),
                lit(probe_deletions).alias("deleted"),
                cost.alias("cost"),
            )

        probes = when(deleted, array(make_probe(2, False, col("n_subsets")))).otherwise(
            array(
                make_probe(1, False, col("n_subsets") - 1),
                make_probe(2, True, coalesce("n_deletions", lit(0))),
            )
        )
        probe_side = primary_postings.repartition("set_id").join(
            size_bounds.where(max_match_size >= size), "set_id"
        )
        probe_costs = probe_side.select(
            "set_id", size, max_match_size, "segment", "signature", inline(probes)
        ).withColumn(
            "price",
            F.sum("cost").over(
                Window.partitionBy("set_id", "segment").orderBy("level")
            ),
        )
        rank = dense_rank().over(
            Window.partitionBy("set_id").orderBy("price", "level", "segment")
        )
        max_diff = self.max_differences(size + max_match_size)
        selected = probe_costs.withColumn("rank", rank).where(
            (col("rank") <= max_diff + 1) & (col("cost") > 0)
        )
        return selected.select("signature", deleted, "set_id", size, max_match_size)


def min_differences(sketch: Column, other_sketch: Column) -> Column:
    """Return the Hamming distance between two sketches, a lower bound on the sets' symmetric difference size."""
    return sum(
        bit_count(sketch[word].bitwiseXOR(other_sketch[word]))
        for word in range(_SKETCH_WORDS)
    )


def _floor_multiply(value: Column, factor: Fraction) -> Column:
    return call_function("div", value * factor.numerator, lit(factor.denominator))

"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

The similarity join is exact: ``segment_index`` has no false negatives, and every edge is verified against
the actual shingles. Large groups avoid all-pairs comparison: identical sets are indexed once, and posting
list members are first compared with the most central member, after which only cross-group pairs are generated.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.corpus import row_key, join_document_results
from tallyhouse.llm.segment_index import SegmentIndex, min_differences
from tallyhouse.llm.shingles import shingle_set
from tallyhouse.operators.graphs import find_component_roots
from tallyhouse.operators.skew import (
    broadcast_if_small,
    join_summary,
    keep_first_per_group,
)
from tallyhouse.scratch import materialized, workspace

_POSTING_LIST_KEY = ["signature", "deleted"]


def _verified(pairs: DataFrame, sets: DataFrame, index: SegmentIndex) -> DataFrame:
    """Return the (``set_id``, ``other_id``) pairs that meet the similarity threshold as (``high``, ``low``) edges."""
    width, (numerator, denominator) = index.width, index.threshold.as_integer_ratio()

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        get_shingles = lru_cache(maxsize=4)(lambda text: shingle_set(text, width))

        def is_similar(left: set, right: set) -> bool:
            intersection_size = len(left & right)
            return (
                intersection_size * denominator
                >= (len(left) + len(right) - intersection_size) * numerator
            )

        for batch in batches:
            texts = (
                batch[name].cast(pa.binary()).to_pylist()
                for name in ("text", "low_text")
            )
            edges = batch.filter(
                [
                    is_similar(get_shingles(left), get_shingles(right))
                    for left, right in zip(*texts)
                ]
            )
            yield {"high": edges["high"], "low": edges["low"]}

    ordered_pairs = pairs.select(
        greatest("set_id", "other_id").alias("high"),
        least("set_id", "other_id").alias("low"),
    )
    distinct_pairs = ordered_pairs.where(col("high") != col("low")).distinct()
    with_low_text = distinct_pairs.join(
        sets.select(col("set_id").alias("low"), col("text").alias("low_text")), "low"
    )
    with_both_texts = with_low_text.join(
        sets.select(col("set_id").alias("high"), "text"), "high"
    )
    return map_batches(
        with_both_texts,
        verify_pairs,
        pa.schema({"high": pa.int64(), "low": pa.int64()}),
    )


def _pairs_with_centres(members: DataFrame) -> DataFrame:
    """Pair each member of a signature's posting lists with the member that has the fewest private shingles."""
    centres = members.groupBy("signature").agg(
        F.min(struct("private", "set_id", "size", "reach")).alias("centre")
    )
    within_size_bounds = (col("size") <= col("centre.reach")) & (
        col("centre.size") <= col("reach")
    )
    candidate_pairs = join_summary(members, centres, ["signature"]).where(
        within_size_bounds
    )
    return candidate_pairs.select("set_id", col("centre.set_id").alias("other_id"))


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``group`` column with the connected component root of each ``set_id``."""
    joined = df.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("group", coalesce("root", "set_id")).drop("root")


def _find_cross_group_pairs(
    lookups: DataFrame, members: DataFrame, index: SegmentIndex
) -> DataFrame:
    """Pair each probe set with the members of its posting lists that are within size bounds and in another group.

    Probes are aggregated to one row per group and size before the join, so no intra-group pairs are generated.
    Sketches then prune candidates that are close to a large group but below the threshold.
    """
    probe_groups = lookups.groupBy(*_POSTING_LIST_KEY, "group", "size").agg(
        F.max("reach").alias("widest_reach")
    )
    indexed_sets = members.select(
        *_POSTING_LIST_KEY,
        struct("set_id", "group", "size", "reach", "sketch").alias("other")
    )
    group = col("group")
    size = col("size")
    other = col("other")
    is_ordered_cross_group = (size < other["size"]) & (group != other["group"]) | (
        size == other["size"]
    ) & (group < other["group"])
    within_size_bounds = (other["size"] <= col("widest_reach")) & (
        size <= other["reach"]
    )
    group_matches = indexed_sets.join(probe_groups, _POSTING_LIST_KEY).where(
        is_ordered_cross_group & within_size_bounds
    )
    passes_sketch_filter = min_differences(
        col("sketch"), other["sketch"]
    ) <= index.max_differences(size + other["size"])
    pairs = group_matches.join(lookups, [*_POSTING_LIST_KEY, "group", "size"]).where(
        (other["size"] <= col("reach")) & passes_sketch_filter
    )
    return pairs.select("set_id", other["set_id"].alias("other_id"))


def _group_sets(sets: DataFrame, index: SegmentIndex, work_dir: str) -> DataFrame:
    """Return the ``fingerprint``, ``key`` and ``group`` of each distinct shingle set.

    The tables without text are much smaller than the postings, so each is size-checked for a broadcast join.
    """
    size_bounds = broadcast_if_small(index.reaches(sets), work_dir)
    postings = materialized(index.postings(sets), work_dir)
    lookups = broadcast_if_small(index.lookups(postings, size_bounds), work_dir)
    matched_postings = postings.select(*_POSTING_LIST_KEY, "set_id").join(
        lookups.select("signature").distinct(), "signature", "left_semi"
    )
    members = broadcast_if_small(matched_postings.join(size_bounds, "set_id"), work_dir)

    roots = find_component_roots(
        broadcast_if_small(
            _verified(_pairs_with_centres(members), sets, index), work_dir
        ),
        work_dir,
    )
    groups = broadcast_if_small(_with_root(index.sketches(sets), roots), work_dir)
    cross_group_pairs = _find_cross_group_pairs(
        lookups.join(groups, "set_id"), members.join(groups, "set_id"), index
    )
    edges = roots.select(col("node").alias("high"), col("root").alias("low")).union(
        _verified(cross_group_pairs, sets, index)
    )
    final_roots = find_component_roots(broadcast_if_small(edges, work_dir), work_dir)
    return _with_root(sets, final_roots).select("fingerprint", "key", "group")


def _find_group_representatives(
    docs: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return a materialized table of each row's ``key``, shingle set ``size`` and ``leader`` (its group's lowest key)."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be over 0 and at most 1."
        )
    index = SegmentIndex(width, Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(row_key(docs).alias("key"), "text")
    with workspace(docs.sparkSession) as work_dir:
        profiles = materialized(index.profiles(texts), work_dir)
        non_empty_profiles = profiles.where(col("size") > 0)
        distinct_profiles = keep_first_per_group(
            non_empty_profiles, ["fingerprint"], ["key"]
        )
        candidates = texts.join(
            broadcast_if_small(index.contenders(texts, distinct_profiles), work_dir),
            "key",
        ).distinct()
        sets = materialized(
            candidates.withColumn("set_id", monotonically_increasing_id()), work_dir
        )

        grouped = _group_sets(sets, index, work_dir)
        with_representative = join_summary(
            grouped,
            grouped.groupBy("group").agg(F.min("key").alias("leader")),
            ["group"],
        )
        min_keys = non_empty_profiles.groupBy("fingerprint").agg(
            F.min("key").alias("key")
        )
        all_fingerprints = min_keys.join(
            with_representative.select("fingerprint", "leader"), "fingerprint", "left"
        )
        representatives = all_fingerprints.select(
            "fingerprint", coalesce("leader", "key").alias("leader")
        )
        assignments = join_summary(profiles, representatives, ["fingerprint"], "left")
        return materialized(
            assignments.select("key", "size", coalesce("leader", "key").alias("leader"))
        )


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Two documents are connected if their ``width``-word shingle sets have a Jaccard similarity of at least
    ``threshold``. Null texts and texts without words match nothing. Rows with a null or duplicate id are matched
    on text like any other; ``component_id`` is null only if all ids in the component are. Other columns are ignored.
    """
    columns = (
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
    )
    return _find_group_representatives(docs, width, threshold).select(*columns)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unmodified copy of the row with the lowest ``doc_id`` (nulls last) in each near-duplicate group.

    Rows without words are never grouped and are all retained.
    """
    key_counts = (
        _find_group_representatives(docs, width, threshold)
        .where(col("size") > 0)
        .groupBy("key", "leader")
        .count()
    )
    is_representative = col("key") == col("leader")
    duplicate_keys = key_counts.where(~is_representative | (col("count") > 1)).select(
        "key", is_representative.alias("is_leader")
    )
    flagged_docs = join_document_results(docs, broadcast_if_small(duplicate_keys))
    deduplicated = (
        flagged_docs.where("is_leader")
        .groupBy("key")
        .agg(min_by("doc", to_json("doc")).alias("doc"))
    )
    return (
        flagged_docs.where(isnull("is_leader"))
        .select("doc")
        .union(deduplicated.select("doc"))
        .select("doc.*")
    )

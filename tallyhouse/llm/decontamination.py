"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. Documents
and benchmark items that share a seed are aligned at the hit, and the surrounding words are
compared. Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    bit_or,
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    posexplode_outer,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import bind, null_to_empty, row_key, join_document_results
from tallyhouse.operators.skew import broadcast_if_small

# The Bloom filter of benchmark seeds has at most 2**20 rows of 64 bits, regardless of benchmark size.
_FILTER_BITS = 20


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed settings. An overlap is ``window`` aligned words with at most ``substitutions`` mismatched or missing.

    The masks are validated to be lossless: for every mismatch pattern, some mask avoids all mismatches.
    """

    masks: tuple[str, ...] = (
        "1110111",
        "111001011",
        "1100100111",
        "110100001011",
        "1110000000111",
    )
    window: int = 16
    substitutions: int = 4

    def __post_init__(self) -> None:
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            mismatch_bits = sum(1 << position for position in positions)
            if all(mask & mismatch_bits for mask in shifted_masks):
                raise ValueError(
                    f"No mask fits an overlap that differs like {mismatch_bits:0{self.window}b}."
                )


def _words(text: Column) -> Column:
    return array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _extract_seeds(texts: DataFrame, key_col: str, seeds: SpacedSeeds) -> DataFrame:
    """Return the key column, ``position`` and ``seed`` for every position where a mask fits within ``text``."""
    hashed = texts.select(
        key_col,
        transform(_words(null_to_empty("text")), lambda word: xxhash64(word)).alias(
            "hashes"
        ),
    )
    hashes = col("hashes")
    position = col("position")

    def hash_seed(index: int, mask: str) -> Column:
        selected_hashes = (
            get(hashes, position + offset)
            for offset, flag in enumerate(mask)
            if flag == "1"
        )
        return when(
            position + len(mask) <= size(hashes), xxhash64(lit(index), *selected_hashes)
        )

    # With a non-outer explode, Spark would tokenize each text again to filter out empty arrays.
    exploded = hashed.select(
        key_col, hashes, posexplode_outer(hashes).alias("position", "hash")
    )
    seed = explode(
        array(*(hash_seed(index, mask) for index, mask in enumerate(seeds.masks)))
    )
    return exploded.select(key_col, position, seed.alias("seed")).where(
        isnotnull("seed")
    )


def _prefilter_by_seed(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Use a Bloom filter to drop nearly all rows whose ``seed`` is not in ``item_seeds`` before the shuffle."""
    block_index = shiftrightunsigned("seed", 64 - _FILTER_BITS)
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = item_seeds.groupBy(block_index.alias("cell")).agg(
        bit_or(bits).alias("set_bits")
    )
    joined = doc_seeds.withColumn("cell", block_index).join(
        broadcast(bloom_filter), "cell"
    )
    return joined.where(col("set_bits").bitwiseAND(bits) == bits).drop(
        "cell", "set_bits"
    )


def _find_candidate_alignments(
    texts: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the candidate item spans and their alignment offsets for each document with seed hits."""
    item_seeds = _extract_seeds(items, "item", seeds).withColumnRenamed(
        "position", "item_position"
    )
    hits = _prefilter_by_seed(_extract_seeds(texts, "key", seeds), item_seeds).join(
        item_seeds, "seed"
    )
    shift = col("shift")
    spans = hits.groupBy(
        "key", "item", (col("position") - col("item_position")).alias("shift")
    ).agg(
        (F.min("item_position") - seeds.window).alias("start"),
        (F.max("item_position") + seeds.window).alias("stop"),
    )
    clipped = spans.withColumn("start", greatest("start", -shift, lit(0)))
    return clipped.groupBy("key").agg(
        collect_list(struct("item", shift, "start", "stop")).alias("stretches")
    )


def _find_verified_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    texts = docs.select(row_key(docs).alias("key"), "text")
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    items = benchmark.select(item_key.alias("item"), "text").distinct()

    def extract_spans(words: Column) -> Column:
        def with_words(span: Column) -> Column:
            span_words = F.slice(
                words, span.start + span.shift + 1, span.stop - span.start
            )
            return span.withField("found", span_words)

        return transform("stretches", with_words)

    candidates = texts.join(
        broadcast_if_small(_find_candidate_alignments(texts, items, seeds)), "key"
    )
    aligned = candidates.select("key", inline(bind(_words(col("text")), extract_spans)))
    pairs = aligned.join(
        items.select("item", _words(col("text")).alias("expected")), "item"
    )

    start = col("start")
    expected = col("expected")
    matches = col("matches")
    doc_start = start + col("shift")
    match_positions = transform(
        "found", lambda word, i: when(word == get(expected, start + i), doc_start + i)
    )
    min_matches = least(size(expected), lit(seeds.window - seeds.substitutions))
    overlap_starts = F.filter(
        matches, lambda pos, i: get(matches, i + min_matches - 1) - pos < seeds.window
    )
    matched = pairs.select(
        "key",
        "item",
        expected,
        explode(array(array_compact(match_positions))).alias("matches"),
    )
    return matched.where(size(overlap_starts) > 0).select(
        "key",
        "item",
        array_min(matches).alias("start_word"),
        (array_max(matches) + 1).alias("end_word"),
        size(matches).alias("matched_words"),
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start_word``, ``end_word`` and ``matched_words`` per verified overlap.

    Words are lowercased runs of letters and digits. An item below the overlap length must match in full;
    one shorter than every mask is ignored as too common. Null and empty texts never match. Documents
    and items are deduplicated by id and text, and other columns are ignored.
    """
    overlaps = _find_verified_overlaps(docs, benchmark, seeds).distinct()
    return overlaps.select(
        "key.doc_id", "item.item_id", "start_word", "end_word", "matched_words"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` overlapped and the maximum ``matched_words`` for each row."""
    aggregations = {
        "n_items": count_distinct("item"),
        "matched_words": F.max("matched_words").cast("long"),
    }
    overlaps = _find_verified_overlaps(docs, benchmark, seeds)
    overlap_stats = overlaps.groupBy("key").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    flagged = docs.select(row_key(docs).alias("key")).join(
        broadcast_if_small(overlap_stats), "key", "left"
    )
    return flagged.select(
        "key.doc_id", isnotnull("n_items").alias("contaminated"), *aggregations
    ).fillna(0, list(aggregations))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap the benchmark, leaving the other rows unchanged."""
    overlap_counts = (
        _find_verified_overlaps(docs, benchmark, seeds).groupBy("key").count()
    )
    return (
        join_document_results(docs, broadcast_if_small(overlap_counts))
        .where(isnull("count"))
        .select("doc.*")
    )

"""Find all pairs of similar counterparty names with a trigram set similarity join.

This is an exact prefix-filter join (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007)
with adaptive prefix lengths (Wang et al., "Can We Beat the Prefix Filtering?", 2012).
Trigrams are sorted by ascending frequency. Similar names can differ in only a few trigrams, so their
first shared trigram falls within a short prefix of each and serves as the bucket key. Oversized
buckets are split on the next shared trigram in the same way. Within a bucket, a 64-bit signature
prunes nearly all dissimilar pairs before they are shuffled (Sandes et al., "Bitmap Filter", 2020).
The filters produce no false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.functions.text import normalize_name, substrings
from tallyhouse.operators.columns import with_columns_once
from tallyhouse.operators.skew import (
    broadcast_if_small,
    join_summary,
    get_shuffle_partitions,
)
from tallyhouse.scratch import materialized, workspace

CROWDED_BUCKET = 256
MAX_SHARED_PREFIX = 4
TILE_NAMES = 256


def find_similar_names(bookings: DataFrame, min_percent: int = 80) -> DataFrame:
    """Return pairs of normalized names with a trigram Jaccard ``similarity`` of at least ``min_percent``."""
    names = materialized(
        _encode_trigrams_by_frequency(bookings).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    with workspace(bookings.sparkSession) as scratch_dir:
        pairs = materialized(
            _generate_candidate_pairs(
                *_assign_buckets(names, min_percent, scratch_dir), min_percent
            )
        )

    def select_with_suffix(suffix: str) -> DataFrame:
        return names.select(
            *(col(name).alias(f"{name}_{suffix}") for name in ("id", "name", "grams"))
        )

    pairs_with_grams = pairs.join(select_with_suffix("a"), "id_a").join(
        select_with_suffix("b"), "id_b"
    )
    overlap = col("shared")
    total_size = size("grams_a") + size("grams_b")
    return (
        with_columns_once(
            pairs_with_grams, shared=size(array_intersect("grams_a", "grams_b"))
        )
        .where(overlap * (100 + min_percent) >= total_size * min_percent)
        .select(
            least("name_a", "name_b").alias("name_a"),
            greatest("name_a", "name_b").alias("name_b"),
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )


def _is_candidate_pair(min_percent: int) -> Column:
    """Build a predicate that applies the bitmap and positional filters to bucket members ``a`` and ``b``."""
    total_size = col("a.size") + col("b.size")
    hamming_distance = bit_count(col("a.signature").bitwiseXOR(col("b.signature")))
    max_overlap = least(
        col("a.size") - col("a.skipped"), col("b.size") - col("b.skipped")
    )
    passes_bitmap_filter = hamming_distance * (100 + min_percent) <= total_size * (
        100 - min_percent
    )
    return passes_bitmap_filter & (
        max_overlap * (100 + min_percent) >= total_size * min_percent
    )


def _generate_candidate_pairs(
    small_bucket_rows: DataFrame, large_bucket_rows: DataFrame, min_percent: int
) -> DataFrame:
    """Return the distinct ID pairs of names that share a bucket and pass the candidate filters."""
    # Buckets that remain large hold many near-duplicates of one name; tiling spreads them across tasks.
    num_tiles = ceil(col("bucket_size") / TILE_NAMES)
    left = large_bucket_rows.withColumn("tile", pmod(xxhash64("id"), num_tiles))
    right = large_bucket_rows.withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )

    def join_candidates(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
        joined = (
            a.alias("a")
            .join(b.alias("b"), on)
            .where(_is_candidate_pair(min_percent) & (col("a.id") < col("b.id")))
        )
        return joined.selectExpr("a.id AS id_a", "b.id AS id_b")

    partitioned = small_bucket_rows.repartition(
        get_shuffle_partitions(small_bucket_rows), "bucket"
    )
    return (
        join_candidates(partitioned, partitioned.hint("merge"), ["bucket"])
        .union(join_candidates(left, right, ["bucket", "tile"]))
        .distinct()
    )


def _encode_trigrams_by_frequency(bookings: DataFrame) -> DataFrame:
    """Return each normalized ``name`` with its integer-encoded trigrams, sorted by ascending frequency.

    Each trigram flips one ``signature`` bit, so Hamming distance is a lower bound on the number of differing trigrams.
    """
    raw_names = bookings.select("counterparty").distinct()
    # Names are small but CPU-intensive to process, so their partitions must not be coalesced by size.
    names = raw_names.select(normalize_name("counterparty").alias("name")).repartition(
        get_shuffle_partitions(bookings), "name"
    )
    trigrams = names.distinct().select(
        "name", explode(substrings(col("name"), 3)).alias("trigram")
    )
    # A code point takes 21 bits, so three can be packed into a bigint without collisions.
    shifted_code_points = (
        shiftleft(F.ascii(substring("trigram", i + 1, 1)).cast("bigint"), 21 * i)
        for i in range(3)
    )
    grams = materialized(
        trigrams.select("name", sum(shifted_code_points).alias("gram"))
    )
    sorted_grams = sort_array(collect_list(struct("count", "gram")))["gram"]
    grams_with_counts = join_summary(
        grams, broadcast_if_small(grams.groupBy("gram").count()), ["gram"]
    )
    signature = bit_xor(expr("shiftleft(1L, int(xxhash64(gram) & 63))"))
    return grams_with_counts.groupBy("name").agg(
        sorted_grams.alias("grams"), signature.alias("signature")
    )


def _assign_buckets(
    names: DataFrame, min_percent: int, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return one row per name and ``bucket``, split into small buckets and buckets that remain oversized.

    ``skipped`` is the number of trigrams skipped to reach the bucket. Only the lists of oversized buckets
    are materialized; the membership rows far outnumber the names and are cheaper to recompute.
    """
    member_columns = ("bucket", "id", "signature", "size", "skipped")
    max_skipped = floor(col("size") * (100 - min_percent) / 100).cast("int")
    large_bucket_rows = names.withColumn("size", size("grams")).withColumns(
        {
            "grams": F.slice("grams", 1, max_skipped + MAX_SHARED_PREFIX),
            "bucket": lit(0),
            "skipped": lit(0),
        }
    )
    small_bucket_dfs = []
    for depth in range(MAX_SHARED_PREFIX):
        # Indexing past the last trigram returns null, so very short names still share a bucket.
        entries = (
            large_bucket_rows.withColumn(
                "skipped", explode(sequence("skipped", max_skipped))
            )
            .withColumn(
                "bucket", xxhash64("bucket", get("grams", col("skipped") + depth))
            )
            .drop("bucket_size")
        )
        bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("bucket_size"))
        large_buckets = broadcast_if_small(
            bucket_sizes.where(col("bucket_size") > CROWDED_BUCKET), scratch_dir
        )
        small_bucket_dfs.append(
            join_summary(entries, large_buckets, ["bucket"], "left_anti").select(
                *member_columns
            )
        )
        large_bucket_rows = join_summary(entries, large_buckets, ["bucket"])
        if large_buckets.isEmpty():
            break
    return reduce(DataFrame.union, small_bucket_dfs), large_bucket_rows.select(
        *member_columns, "bucket_size"
    )

"""Mine candidate keywords from the words of uncategorized bookings."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.text import booking_words
from tallyhouse.operators.categories import categorize, filter_uncategorized
from tallyhouse.operators.skew import broadcast_if_small, join_summary
from tallyhouse.schema import NO_CATEGORY
from tallyhouse.scratch import materialized

_PICKS_PER_REWRITE = 4


def suggest_keywords(
    bookings: DataFrame,
    rules: DataFrame,
    min_support: int = 5,
    min_purity_percent: int = 90,
) -> DataFrame:
    """Return words that are strongly associated with one category and also occur in uncategorized bookings."""
    words = categorize(bookings, rules).select(
        "sub_account", "category", explode(booking_words()).alias("word")
    )
    is_uncategorized = col("category") == NO_CATEGORY
    categorized_count = when(~is_uncategorized, col("count"))
    support = col("support")
    return (
        words.groupBy("sub_account", "word", "category")
        .count()
        .groupBy("sub_account", "word")
        .agg(
            min_by(
                "category",
                when(~is_uncategorized, struct(-categorized_count, "category")),
            ).alias("category"),
            F.max(categorized_count).alias("support"),
            F.sum(categorized_count).alias("categorized"),
            F.sum(when(is_uncategorized, col("count"))).alias("uncategorized"),
        )
        .where(isnotnull("uncategorized"))
        .where(
            (support >= min_support)
            & (support * 100 >= col("categorized") * min_purity_percent)
        )
        .withColumn("purity", support / col("categorized"))
    )


def _word_counts(word_sets: DataFrame) -> DataFrame:
    """Count bookings per sub-account and word. The row with a null word holds the sub-account total."""
    words = explode(array_append("words", lit(None).cast("string"))).alias("word")
    exploded = word_sets.select("sub_account", "bookings", words)
    return exploded.groupBy("sub_account", "word").agg(
        F.sum("bookings").alias("bookings")
    )


def _uncategorized_word_sets(bookings: DataFrame, rules: DataFrame) -> DataFrame:
    return filter_uncategorized(bookings, rules).select(
        "sub_account", booking_words().alias("words"), lit(1).alias("bookings")
    )


def find_frequent_uncategorized_words(
    bookings: DataFrame, rules: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Return words that occur in at least ``min_percent`` percent of a sub-account's uncategorized bookings.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    counts = materialized(_word_counts(_uncategorized_word_sets(bookings, rules)))
    totals = counts.where(isnull("word")).select(
        "sub_account", col("bookings").alias("uncategorized")
    )
    words = join_summary(
        counts.where(isnotnull("word")), broadcast_if_small(totals), ["sub_account"]
    )
    return words.where(col("bookings") * 100 >= col("uncategorized") * min_percent)


def compute_greedy_keyword_cover(
    bookings: DataFrame, rules: DataFrame, max_keywords: int = 10
) -> DataFrame:
    """Run greedy set cover per sub-account, selecting the word in the most remaining uncategorized bookings each round.

    Bookings with identical word sets are aggregated up front. Each round then makes a single pass
    over those word sets for all sub-accounts.
    """
    word_sets = _uncategorized_word_sets(bookings, rules).withColumn(
        "words", sort_array("words")
    )
    remaining = word_sets.groupBy("sub_account", "words").agg(
        F.sum("bookings").alias("bookings")
    )
    gain = when(isnotnull("word"), col("bookings"))
    selected = []
    for round_no in range(1, max_keywords + 1):
        # A round removes few word sets, so reapplying the filters is cheaper than materializing every round.
        if len(selected) % _PICKS_PER_REWRITE == 0:
            remaining = materialized(remaining)
        best_words = broadcast_if_small(
            _word_counts(remaining)
            .groupBy("sub_account")
            .agg(
                lit(round_no).alias("round_no"),
                min_by("word", struct(isnull("word"), -gain, "word")).alias("word"),
                F.max(gain).alias("newly_covered"),
                (F.max("bookings") - F.max(gain)).alias("still_uncovered"),
            )
            .where(isnotnull("word"))
        )
        selected.append(best_words)
        uncovered = join_summary(remaining, best_words, ["sub_account"]).where(
            ~array_contains("words", col("word"))
        )
        remaining = uncovered.select(*remaining.columns)
    return reduce(DataFrame.union, selected)

"""Induction of interpretable keyword rules from manually labelled bookings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
)

from tallyhouse.functions.bookings import match_text
from tallyhouse.functions.text import extract_words
from tallyhouse.operators.matching import with_keyword_hits
from tallyhouse.scratch import materialized

MIN_SUPPORT = 2
MIN_PRECISION = 0.6
MAX_KEYWORDS = 100

# One rule set is learned for all accounts, so rules and examples share a placeholder sub-account.
_ALL = ""


def learn_rules(train_df: DataFrame) -> DataFrame:
    """Return one rule per learned ``category``, with ``is_income``, ``keywords`` and their ``precision``.

    Words associated mainly with one label are scored by substring matching, the same way rules are
    applied. Each booking then votes for the most reliable matching keyword of its label, which prunes
    redundant keywords. Rules should be applied in descending order of precision.
    """
    examples = materialized(
        train_df.select(
            lit(_ALL).alias("sub_account"),
            "label",
            match_text().alias("text"),
            isnull("debit").alias("is_credit"),
        )
    )
    scored_keywords = materialized(
        _filter_reliable_keywords(examples, _find_candidate_keywords(examples))
    )
    correct_hits = F.filter("hits", lambda hit: hit["category"] == col("label"))
    votes = (
        _with_keyword_matches(
            examples, scored_keywords, F.round(-1e6 * col("reliability"))
        )
        .select(inline(F.slice(correct_hits, 1, 1)))
        .groupBy("category", "keyword")
        .agg(count("*").alias("votes"))
    )
    rank_window = Window.partitionBy("category").orderBy(desc("votes"), "keyword")
    top_keywords = votes.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= MAX_KEYWORDS
    )
    rules = (
        top_keywords.join(scored_keywords, ["category", "keyword"])
        .groupBy("category")
        .agg(
            sort_array(collect_list(struct("place", "keyword")))["keyword"].alias(
                "keywords"
            ),
            (F.sum("right") / F.sum("matched")).alias("precision"),
        )
    )
    is_income = (count_if("is_credit") * 2 > count("*")).alias("is_income")
    directions = examples.groupBy(col("label").alias("category")).agg(is_income)
    return directions.join(rules, "category")


def _find_candidate_keywords(examples: DataFrame) -> DataFrame:
    """Return each frequent word as a ``keyword`` for its most common label, with that count as ``support``."""
    words = examples.select(
        "label", explode(extract_words(col("text"), 3)).alias("keyword")
    )
    counts = (
        words.groupBy("keyword", "label").count().where(col("count") >= MIN_SUPPORT)
    )
    return counts.groupBy("keyword").agg(
        min_by("label", struct(-col("count"), "label")).alias("category"),
        F.max("count").alias("support"),
    )


def _filter_reliable_keywords(examples: DataFrame, candidates: DataFrame) -> DataFrame:
    hits = _with_keyword_matches(examples, candidates, lit(0)).select(
        "label", inline("hits")
    )
    counts = hits.groupBy("keyword").agg(
        count("*").alias("matched"),
        count_if(col("label") == col("category")).alias("right"),
    )
    precise_keywords = counts.where(col("right") >= MIN_PRECISION * col("matched"))
    # Using support favours whole words over substrings; a pseudo-count of two misses penalizes rare words.
    return candidates.join(precise_keywords, "keyword").withColumn(
        "reliability", col("support") / (col("matched") + 2)
    )


def _with_keyword_matches(
    examples: DataFrame, keywords: DataFrame, priority: Column
) -> DataFrame:
    """Match the examples against one candidate rule per keyword."""
    rules = keywords.select(
        lit(_ALL).alias("sub_account"),
        priority.alias("priority"),
        "category",
        lit(False).alias("is_income"),
        array("keyword").alias("keywords"),
    )
    return with_keyword_hits(examples, rules, col("text"))

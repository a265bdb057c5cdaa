"""Find all keywords of a rule set that occur in a text.

Matching is literal and case-sensitive. An empty keyword matches every text; a null keyword never matches.

Testing each keyword with ``contains`` is O(rows * keywords). Instead, the rules are broadcast and an
Aho-Corasick automaton finds all keywords in one pass over each text, without shuffling the bookings.
Rule sets that exceed the broadcast size limit (about a million keywords) fall back to joins, with
identical results.
"""

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    explode,
    get,
    greatest,
    isnotnull,
    left,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from tallyhouse.functions.text import substrings
from tallyhouse.operators.columns import with_columns_once
from tallyhouse.operators.skew import collect_if_small, join_summary

_PREFIX_LENGTHS = (1, 2, 4, 8)

_HIT_ARROW_TYPE = pa.struct(
    {
        "priority": pa.int32(),
        "position": pa.int32(),
        "keyword": pa.string(),
        "category": pa.string(),
        "is_income": pa.bool_(),
    }
)
_HITS_SPARK_TYPE = "array<struct<priority: int, position: int, keyword: string, category: string, is_income: boolean>>"


def explode_rule_keywords(rules: DataFrame) -> DataFrame:
    """Return one row per rule and distinct non-null keyword; ``position`` preserves the list order."""
    keywords = posexplode(array_distinct("keywords")).alias("position", "keyword")
    exploded = rules.select(
        "sub_account", col("priority").cast("int"), "category", "is_income", keywords
    )
    return exploded.where(isnotnull("keyword"))


def with_keyword_hits(
    df: DataFrame,
    rules: DataFrame,
    text: Column,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Add ``hits``: the keywords of the row's ``sub_account`` that occur in a non-null ``text``.

    Each hit contains its rule's ``priority``, ``category`` and ``is_income``, plus the ``keyword`` and its
    ``position`` in the rule. Hits are sorted by priority and position, so the first takes precedence.
    ``normalize`` is applied to both text and keywords before they are compared.
    """
    keywords = explode_rule_keywords(rules).withColumn(
        "pattern", normalize(col("keyword"))
    )
    collected = collect_if_small(keywords)
    if collected is None:
        return _with_hits_by_join(df, keywords, normalize(text))
    return with_columns_once(
        df,
        hits=_build_keyword_search(
            df.sparkSession, collected, normalize(text), only_winner=False
        ),
    )


def with_winning_category(df: DataFrame, rules: DataFrame, text: Column) -> DataFrame:
    """Add ``winner``: the category of the row's first hit, or null if nothing matches."""
    keywords = explode_rule_keywords(rules).withColumn("pattern", col("keyword"))
    collected = collect_if_small(keywords)
    if collected is None:
        return (
            _with_hits_by_join(df, keywords, text)
            .withColumn("winner", get("hits", 0)["category"])
            .drop("hits")
        )
    return with_columns_once(
        df,
        winner=_build_keyword_search(
            df.sparkSession, collected, text, only_winner=True
        ),
    )


def _build_keyword_search(
    spark: SparkSession, keywords: pa.Table, text: Column, only_winner: bool
) -> Column:
    """Build a column of all hits in ``text``, or just the first hit's category if ``only_winner`` is set."""
    # Workers cache broadcast values, so the empty dictionary serves as a per-worker cache of automata.
    sorted_keywords = keywords.sort_by(
        [("priority", "ascending"), ("position", "ascending")]
    )
    broadcast_state = spark.sparkContext.broadcast((sorted_keywords, {}))

    def build_automata(
        entries: pa.Table,
    ) -> dict[str, tuple[list[int], ahocorasick.Automaton]]:
        patterns_by_sub_account: dict[str, dict[str, list[int]]] = {}
        for index, (sub_account, pattern) in enumerate(
            zip(*entries.select(["sub_account", "pattern"]).to_pydict().values())
        ):
            patterns_by_sub_account.setdefault(sub_account, {}).setdefault(
                pattern, []
            ).append(index)
        automata = {}
        for sub_account, patterns in patterns_by_sub_account.items():
            automaton = ahocorasick.Automaton()
            for pattern, indices in patterns.items():
                automaton.add_word(pattern, indices)
            automaton.make_automaton()
            automata[sub_account] = patterns.get("", []), automaton
        return automata

    @arrow_udf("string" if only_winner else _HITS_SPARK_TYPE)
    def keyword_hits(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        entries, automata = broadcast_state.value
        automata.update(automata or build_automata(entries))
        hits = pa.StructArray.from_arrays(
            [entries[name].combine_chunks() for name in _HIT_ARROW_TYPE.names],
            fields=list(_HIT_ARROW_TYPE),
        )

        def find_matches(sub_account: str, text: str) -> list[int]:
            matches, automaton = automata.get(sub_account, ([], None))
            for _, indices in automaton.iter(text) if automaton else ():
                matches = sorted({*matches, *indices}) if matches else indices
            return matches

        for batch in batches:
            matches = map(
                find_matches,
                *(column.to_numpy(zero_copy_only=False) for column in batch)
            )
            if only_winner:
                yield hits.field("category").take(
                    pa.array(
                        [indices[0] if indices else None for indices in matches],
                        pa.int32(),
                    )
                )
            else:
                hit_indices = pa.array(list(matches), pa.list_(pa.int32()))
                yield pa.ListArray.from_arrays(
                    hit_indices.offsets, hits.take(hit_indices.values)
                )

    return keyword_hits("sub_account", text)


def _with_hits_by_join(df: DataFrame, keywords: DataFrame, text: Column) -> DataFrame:
    """Add ``hits`` by joining text substrings to keyword prefixes, then checking each candidate for a full match."""
    text_key = ("sub_account", "text_digest")
    hashed = df.withColumn("text_digest", unhex(sha2(text, 256)))
    texts = hashed.select(*text_key, text.alias("text")).distinct()

    ngrams = concat(
        lit([""]), *(substrings(col("text"), length) for length in _PREFIX_LENGTHS)
    )
    valid_lengths = (
        when(F.length("pattern") >= length, length) for length in _PREFIX_LENGTHS
    )
    prefixes = keywords.withColumn(
        "anchor", left("pattern", greatest(lit(0), *valid_lengths))
    )
    candidates = texts.select(*text_key, explode(ngrams).alias("anchor")).join(
        prefixes, ["sub_account", "anchor"]
    )

    hits_by_text = (
        join_summary(candidates, texts, text_key)
        .where(contains("text", "pattern"))
        .groupBy(*text_key)
        .agg(sort_array(collect_list(struct(*_HIT_ARROW_TYPE.names))).alias("hits"))
    )
    joined = join_summary(hashed, hits_by_text, text_key, "left").drop("text_digest")
    return joined.withColumn("hits", coalesce("hits", array().cast(_HITS_SPARK_TYPE)))

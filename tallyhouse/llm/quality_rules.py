"""Quality filtering with fixed base rules and interpretable rules learned from labels.

Statistics and rules are row-level built-in expressions, so applying them needs no shuffle or Python UDF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tallyhouse.llm.corpus import bind, sample_labelled_documents, null_to_empty
from tallyhouse.llm.decision_list import DecisionList, learn_decision_list

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once."""

    def build_trigram(word: Column, start: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[start + 1], words[start + 2]).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeated(trigram: Column, i: Column) -> Column:
            return (trigram.text == get(sorted_trigrams, i - 1).text) | (
                trigram.text == get(sorted_trigrams, i + 1).text
            )

        positions = transform(
            F.filter(sorted_trigrams, is_repeated),
            lambda trigram: sequence(trigram.start, trigram.start + 2),
        )
        return size(array_distinct(flatten(positions)))

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return bind(sort_array(transform(start_words, build_trigram)), count_covered_words)


def _compute_text_counts(df: DataFrame, passthrough_col: str) -> DataFrame:
    """Return ``passthrough_col`` and the counts for each ``text``. Spark prunes any unused counts."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = df.select(
        passthrough_col,
        null_to_empty("text").alias("text"),
        array_remove(split(null_to_empty("text"), f"[{_WHITESPACE_CHARS}]+"), "").alias(
            "words"
        ),
        F.filter(
            split(null_to_empty("text"), "\n"),
            lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]"),
        ).alias("lines"),
    )

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind(words, _count_repeated_words),
        "n_lines": size(lines),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("0-9"),
        "n_stops": count_chars(".!?"),
    }
    return tokenized.select(
        passthrough_col,
        *(value.cast("long").alias(name) for name, value in counts.items()),
    )


def _statistics() -> Column:
    """Build a struct of the features available to rules, derived from the count columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return struct(
        col("n_words").cast("double").alias("n_words"),
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_repeat_words", "n_words").alias("repeat_word_share"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_share"),
        ratio("n_capitals", "word_chars").alias("capital_share"),
        ratio("n_digits", "word_chars").alias("digit_share"),
        ratio("n_stops", "n_words").alias("stops_per_word"),
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_words", "n_lines").alias("words_per_line"),
    )


def _base_failed() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> DecisionList:
    """Learn rules that predict ``quality`` 0 from the statistics of at most ``max_labelled`` labelled documents.

    The base rules are applied first, so only texts that pass them are used for training. No rules are
    learned unless those texts include both classes.
    """
    counts = _compute_text_counts(
        sample_labelled_documents(docs, labels, "quality", max_labelled), "label"
    )
    examples = sorted(
        counts.where(~_base_failed())
        .select(_statistics().alias("statistics"), "label")
        .collect()
    )
    return learn_decision_list(
        [row.statistics.asDict() for row in examples],
        [row.label == 0 for row in examples],
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, five counts, ``base_failed``, ``kept`` and matching learned ``rule``, if any.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``
    (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words``
    (words in repeated trigrams). A text is kept unless it is too short, too repetitive or flagged by a rule.
    Null text is treated as empty and fails. Duplicate rows get the same result, and other columns are ignored.
    """
    failed = _base_failed()
    rule = rules.first_rule(_statistics())
    return _compute_text_counts(docs, "doc_id").select(
        "doc_id",
        *_BASE_COUNTS,
        failed.alias("base_failed"),
        (~failed & rule.isNull()).alias("kept"),
        rule.alias("rule"),
    )

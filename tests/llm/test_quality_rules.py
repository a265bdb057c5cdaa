"""Tests for quality statistics against a pure-Python reference, and for learned rules on held-out rows."""

import random
import re
from collections import Counter

from pyspark.sql.functions import struct

from tallyhouse.llm.decision_list import learn_decision_list
from tallyhouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, labels, prose, words
from tests.support import to_multiset, get_physical_plan, values


def compute_reference_result(text):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
        None,
    )


def test_applies_only_base_rules_without_usable_labels(spark):
    rng, passage = random.Random(0), prose(1, 15)
    texts = [
        "".join(rng.choices(["a ", "b ", "#", "\n", "\r", "𐐨<", "\xa0"], k=size))
        for size in range(100)
    ]
    texts += [
        prose(0, 49),
        prose(0, 50),
        f"{passage} {passage} {prose(2, 30)}",
        f"{passage} {passage} {prose(2, 29)}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = make_documents_df(spark, rows)
    result = apply_quality_rules(
        docs, learn_quality_rules(docs, labels(spark, [(None, 0, 0), (101, None, 0)]))
    )
    assert to_multiset(result.collect()) == to_multiset(
        (doc_id, *compute_reference_result(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Exchange", get_physical_plan(result))


def test_decision_list_learns_conjunctions_from_noisy_labels(spark):
    rng = random.Random(1)
    examples = [{feature: rng.random() for feature in "abcd"} for _ in range(4_000)]
    targets = [
        row["a"] > 0.85 or (row["b"] > 0.6 and row["c"] <= 0.3) for row in examples
    ]
    model = learn_decision_list(
        examples[:3_000], [label != (rng.random() < 0.03) for label in targets[:3_000]]
    )
    assert len(model.rules) <= 5
    predictions = (
        spark.createDataFrame(examples[3_000:])
        .select(model.first_rule(struct(*"abcd")))
        .collect()
    )
    assert (
        sum(
            (rule is not None) == label
            for (rule,), label in zip(predictions, targets[3_000:])
        )
        > 970
    )


def test_learned_rules_reject_held_out_low_quality_docs_and_report_matching_rule(spark):
    formatters = (
        " ".join,
        " ".join,
        " | ".join,
        lambda tokens: " ".join(tokens).upper(),
    )
    docs = make_documents_df(
        spark, [(i, formatters[i % 4](words(i, 60 + i % 37))) for i in range(200)]
    )
    labels_df = labels(spark, [(i, int(i % 4 < 2), 0) for i in range(120)])
    result = apply_quality_rules(docs, learn_quality_rules(docs, labels_df))
    assert values(result, "doc_id", "kept") == [(i, i % 4 < 2) for i in range(200)]
    assert result.where("doc_id = 199").first().rule == "capital_share > 0.5"


def test_empty_input_yields_no_rules_or_rows(spark):
    model = learn_quality_rules(make_documents_df(spark, []), labels(spark, []))
    assert (
        model.rules == ()
        and apply_quality_rules(make_documents_df(spark, []), model).collect() == []
    )

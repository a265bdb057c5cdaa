"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.boosting import fit_boosted_trees
from tallyhouse.llm.pii import (
    find_personal_data,
    redact_personal_data,
    train_pii_detector,
)
from tallyhouse.llm.pii_candidates import find_base_spans, find_candidate_spans
from tallyhouse.llm.pii_examples import generate_training_examples
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.support import to_multiset, get_physical_plan, values


@pytest.fixture(scope="module")
def detector(spark):
    return train_pii_detector(generate_training_examples(spark))


def find_reference_matches(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card_number(value):
        luhn_terms = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            16 <= len(luhn_terms) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in patterns.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._-+ (1é",
                "x@y.z",
                "255.",
                "0256.",
                "1.2.3",
                "4111 1111",
                "11111111",
                "+49 30",
            ]
        )
    )
)
def test_base_spans_match_reference_regexes(parts):
    assert list(find_base_spans("".join(parts))) == find_reference_matches(
        "".join(parts)
    )


@pytest.mark.parametrize("run", ["1", "a", "a.", "+1", "=", "a@"])
def test_long_repetitive_input_is_scanned_in_linear_time(run):
    text = run * 100_000 + " @ 1"
    assert not list(find_base_spans(text))
    assert len(find_candidate_spans(text)) < 10


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(2_000, 3))
    targets = (features[:, 0] > 0.2) ^ (features[:, 1] > -0.3)
    trees = fit_boosted_trees(
        features[:1_500], targets[:1_500].astype(float), n_trees=20
    )
    assert np.mean((trees.margins(features[1_500:]) > 0) == targets[1_500:]) > 0.95


def test_detects_held_out_pii_with_calibrated_probabilities(spark, detector):
    examples = generate_training_examples(spark, 800, seed=1).collect()
    expected = {(i, *span) for i, row in enumerate(examples) for span in row.spans}
    predictions = enumerate(detector.find([row.text for row in examples]))
    detected = {
        (i, span["kind"], span["start"], span["end"]): span
        for i, spans in predictions
        for span in spans
    }
    assert len(expected & detected.keys()) > 0.97 * len(expected)
    non_base_results = [
        (span["probability"], key in expected)
        for key, span in detected.items()
        if not span["is_base"]
    ]
    mean_probability, precision = np.mean(non_base_results, axis=0)
    assert precision > 0.95 and abs(mean_probability - precision) < 0.03


def test_redacts_pii_based_on_format_and_context(spark, detector):
    expected = {
        "𐐨 ann@mail.example.com, 10.0.0.1": "𐐨 [EMAIL], [IP]",
        "write to ann [at] example [dot] com now": "write to [EMAIL] now",
        "call 555-0162 today": "call [PHONE] today",
        "it is +1 (208) 555-1177 4111111111111111 then": "it is [PHONE] [CARD] then",
        "use password=f8cb0ab732d29a210e here": "use password=[SECRET] here",
        "see order 4829301 of 2021-03-14": "see order 4829301 of 2021-03-14",
        "4111111111111111@example.com": "[EMAIL]",
        None: None,
    }
    redacted_df = redact_personal_data(
        make_documents_df(spark, enumerate(expected)), detector
    )
    assert values(redacted_df, "doc_id", "text") == list(enumerate(expected.values()))


def test_detection_handles_edge_cases_long_text_and_empty_input(spark, detector):
    rows = [*EDGE_CASE_ROWS, (1, "a " * 50_000 + "ann@example.com")]
    result = find_personal_data(make_documents_df(spark, rows), detector)
    assert "Exchange" not in get_physical_plan(result)
    expected = [(doc_id, [100_000] if doc_id == 1 else []) for doc_id, _ in rows]
    assert to_multiset(result.select("doc_id", "pii.start").collect()) == to_multiset(
        expected
    )
    assert find_personal_data(make_documents_df(spark, []), detector).collect() == []

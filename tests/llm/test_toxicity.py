"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
from itertools import groupby, product

import numpy as np
import pytest

from tallyhouse.llm.deobfuscation import decode_units, readings, deobfuscate_texts
from tallyhouse.llm.logistic import SparseMatrix, fit_logistic, fit_sparse_logistic
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, labels, words
from tests.support import to_multiset

INSULTS = ("idiot", "loser", "fool")
VOCABULARY = [*words("toxicity", 300), "good", "book", "a"]


def make_text(seed):
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=60) + rng.choices(INSULTS, k=2 * (seed % 4 == 0))
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark, [*((i, make_text(i)) for i in range(400)), *EDGE_CASE_ROWS]
    )
    label_rows = [(i, None, int(i % 4 == 0)) for i in range(300)]
    return train_toxicity_model(
        docs,
        labels(
            spark, [*label_rows, (None, 1, 1), (1, 1, None), (9001, 1, 0), (0, 1, 0)]
        ),
    )


def test_classifies_held_out_texts(model):
    seeds = np.arange(300, 600)
    assert list(model.scores([make_text(int(seed)) for seed in seeds]) >= 0.5) == list(
        seeds % 4 == 0
    )


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("1d10t", "idiot"),
        ("L0$3R!!!", "loser"),
        ("i d i o t", "idiot"),
        ("l.o.s.e.r", "loser"),
        ("fooooool", "fool"),
        ("iiiidiot", "idiot"),
        ("f 0 0 l", "fool"),
        ("id\u200bіоt", "idiot"),
        ("l*ser", "loser"),
        ("a i d i o t", "a idiot"),
    ],
)
def test_obfuscated_insult_is_decoded_and_scored_as_toxic(model, disguised, plain):
    text = f"Good book, {disguised} good."
    assert deobfuscate_texts([text], model.characters).to_pylist() == [
        f"good book {plain} good"
    ]
    assert model.scores([text])[0] > 0.5


def test_viterbi_finds_minimum_cost_path(model):
    def compute_path_cost(path):
        state = np.zeros(1, np.int64)
        total_cost = sum(channel_cost for _, channel_cost in path)
        for char in "".join(text for text, _ in path) + " ":
            step_costs, state = model.characters.extend(state, np.array([ord(char)]))
            total_cost += step_costs[0]
        return total_cost

    def decode_brute_force(unit):
        paths = product(
            *(readings(char, min(len(list(run)), 3)) for char, run in groupby(unit))
        )
        return " ".join(
            "".join(text for text, _ in min(paths, key=compute_path_cost)).split()
        )

    rng = random.Random(1)
    units = ["".join(rng.choices("lo01$e. kk", k=rng.randint(1, 5))) for _ in range(40)]
    assert decode_units(units, model.characters) == list(map(decode_brute_force, units))


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, "good book " * 50_000 + "l0ser")]
    )
    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns and to_multiset(
        clean_df.select("doc_id", "text").collect()
    ) == to_multiset(EDGE_CASE_ROWS)
    assert all(
        0 < row.score < 1
        for row in score_toxicity(docs, model).select("score").collect()
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity_model(make_documents_df(spark, []), labels(spark, []))
    assert model.scores(["idiot", ""]).max() < 0.5
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # These synthetic insults share no stem, so the model must select a separate term for each from its six candidates.
    insults = [
        "".join(letters) + "orbat"
        for letters in product("aeiou", "bcdfgh", "jklmnpqrst")
    ]
    rng = random.Random(3)
    texts = [
        " ".join([*rng.sample(VOCABULARY[:300], 6), last_word])
        for last_word in insults * 8 + ["good"] * 9000
    ]
    label_rows = [(i, None, int(i < 8 * len(insults))) for i in range(len(texts))]
    model = train_toxicity_model(
        make_documents_df(spark, enumerate(texts)), labels(spark, label_rows)
    )
    assert (
        (model.scores([f"book {insult}" for insult in insults]) >= 0.5).sum()
        == len(insults)
        == 300
    )
    assert model.scores(texts[-1000:]).max() < 0.5


def test_training_collects_feature_values_only_for_predictive_terms(spark, monkeypatch):
    docs = make_documents_df(spark, [(i, make_text(i)) for i in range(400)])
    collected_tables = []
    original_to_arrow = type(docs).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    model = train_toxicity_model(
        docs, labels(spark, [(i, None, int(i % 4 == 0)) for i in range(400)])
    )
    assert model.scores([f"good book {insult}" for insult in INSULTS]).min() > 0.5
    assert (
        0
        < sum(len(table) for table in collected_tables if "value" in table.column_names)
        < 10_000
    )


def test_sparse_logistic_regression_matches_dense():
    rng = np.random.default_rng(4)
    dense = rng.random((300, 20)) * (rng.random((300, 20)) < 0.2)
    targets = (dense[:, :3].sum(axis=1) > rng.random(300)).astype(float)
    sparse = SparseMatrix(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    expected = np.append(*fit_logistic(dense, targets, 0.1))
    assert fit_sparse_logistic(sparse, targets, 0.1, np.zeros(21)) == pytest.approx(
        expected, abs=1e-4
    )

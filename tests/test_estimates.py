"""Test sketch estimates against exact results, and ML models against held-out data."""

import json
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.learning.classifier import predict_categories, train_classifier
from tallyhouse.learning.forecast import forecast_expenses
from tallyhouse.learning.habits import score_bookings
from tallyhouse.learning.segments import cluster_accounts_by_spending
from tallyhouse.operators.sketches import (
    estimate_amount_quantiles,
    estimate_distinct_counterparties,
)
from tallyhouse.plans.training import (
    train_and_predict_categories,
    learn_rule_file,
    load_classifier,
)
from tallyhouse.queries import learned, reports
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.learned import CUTOFF
from tallyhouse.schema import ACCOUNT_KEY
from tallyhouse.sinks.tables import read_latest_version
from tests.support import (
    to_multiset,
    make_booking,
    compute_labelled_rows,
    ledger,
    read_stored_rows,
    table,
    values,
)


def get_account_key(row):
    return tuple(row[name] for name in ACCOUNT_KEY)


def split_labelled_bookings(data_dir):
    """Split manually labelled bookings into a training set (before the cutoff) and a test set (on or after it)."""
    labels = {
        row["booking_id"]: row["category"]
        for row in read_stored_rows(data_dir, "category_labels")
    }
    rows = [
        row | {"label": label}
        for row in compute_labelled_rows(data_dir)
        if (label := labels.get(row["booking_id"]))
    ]
    return [row for row in rows if row["booking_date"] < CUTOFF], [
        row for row in rows if row["booking_date"] >= CUTOFF
    ]


def with_wrong_test_labels(inputs):
    dates_df = inputs.ledger().select("booking_id", "booking_date")
    corrupted_label = when(col("booking_date") >= CUTOFF, "wrong").otherwise(
        col("category")
    )
    return (
        inputs.table("category_labels")
        .join(dates_df, "booking_id")
        .select("booking_id", corrupted_label.alias("category"))
    )


def test_approx_distinct_counterparties_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in compute_labelled_rows(data_dir):
        if row["counterparty"] is not None:
            for month in (row["year_month"], None):
                groups[row["category"], month].append(row["counterparty"])
    estimates = reports.approx_distinct_counterparties(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*key, len(names)) for key, names in groups.items()
    )
    for row in estimates:
        assert row.counterparties == pytest.approx(
            len(set(groups[row[:2]])), rel=0.05, abs=2
        )


def test_high_cardinality_estimate_is_independent_of_order_and_duplicates(spark):
    ids_df = spark.range(60_000, numPartitions=1)
    df = ids_df.selectExpr(
        "'c' AS category", "'2024/01' AS year_month", "string(id) AS counterparty"
    )
    estimates = values(estimate_distinct_counterparties(df), "counterparties")
    estimates_with_duplicates = values(
        estimate_distinct_counterparties(df.union(df).repartition(7)), "counterparties"
    )
    assert estimates == estimates_with_duplicates
    assert estimates[0][0] == pytest.approx(60_000, rel=0.03)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in compute_labelled_rows(data_dir):
        if row["amount"] is not None:
            groups[row["direction"], row["category"]].append(abs(row["amount"]))
    estimates = reports.approx_amount_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*key, len(amounts)) for key, amounts in groups.items()
    )
    for row in estimates:
        amounts = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.005) * len(amounts) - 1
            )


def test_approx_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    ids_df = spark.range(500_000)
    df = ids_df.selectExpr(
        "'d' AS direction", "'c' AS category", "CAST(-id AS decimal(18,2)) AS amount"
    )
    estimates = estimate_amount_quantiles(df).first()[3:]
    assert [float(amount) / 500_000 for amount in estimates] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.002
    )


def test_classifier_outperforms_counterparty_lookup_baseline(spark, sample_dir):
    train_rows, test_rows = split_labelled_bookings(sample_dir)
    predictions = {
        row.booking_id: row
        for row in learned.learned_categories(spark, sample_dir).collect()
    }
    assert len(predictions) == len(read_stored_rows(sample_dir, "ledger_bookings"))
    split_counts = Counter(row.label_use for row in predictions.values())
    assert (split_counts["train"], split_counts["test"]) == (
        len(train_rows),
        len(test_rows),
    )
    assert all(0 <= row.confidence <= 1 for row in predictions.values())

    def predict_baseline(counterparty):
        matching_rows = [
            row
            for row in train_rows
            if counterparty is not None and row["counterparty"] == counterparty
        ]
        return Counter(row["label"] for row in matching_rows or train_rows).most_common(
            1
        )[0][0]

    baseline_errors = sum(
        predict_baseline(row["counterparty"]) != row["label"] for row in test_rows
    )
    model_errors = sum(
        predictions[row["booking_id"]].predicted_category != row["label"]
        for row in test_rows
    )
    assert model_errors <= baseline_errors / 4


def test_saved_model_ignores_test_labels_and_predicts_without_retraining(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    columns = ("booking_id", "predicted_category", "confidence")
    train_and_predict_categories(
        inputs.ledger(), with_wrong_test_labels(inputs), CUTOFF, str(tmp_path)
    )
    predictions_df = predict_categories(
        inputs.ledger(), load_classifier(spark, str(tmp_path))
    )
    assert to_multiset(values(predictions_df, *columns)) == to_multiset(
        values(learned.learned_categories(spark, awkward_dir), *columns)
    )
    accuracy_df = read_latest_version(spark, f"{tmp_path}/accuracy")
    assert values(accuracy_df, "labels", "accuracy") == [
        (len(split_labelled_bookings(awkward_dir)[1]), 0.0)
    ]


@pytest.mark.parametrize(
    "day, expected",
    [("2024-01-01", ("test", None, None)), ("2023-12-31", ("train", "A", 1.0))],
)
def test_prediction_requires_at_least_one_training_label(
    spark, tmp_path, day, expected
):
    labels_df = table(
        spark,
        "category_labels",
        [{"booking_id": 1, "category": "A"}, {"booking_id": 9, "category": "B"}],
    )
    predictions_df = train_and_predict_categories(
        ledger(spark, make_booking(day)), labels_df, CUTOFF, str(tmp_path)
    )
    assert values(predictions_df, "label_use", "predicted_category", "confidence") == [
        expected
    ]


def test_learned_rules_meet_min_support_and_generalize_to_test_set(
    spark, sample_dir, tmp_path
):
    train_rows, test_rows = split_labelled_bookings(sample_dir)
    rules = learned.learned_rule_set(spark, sample_dir).sort("priority").collect()
    assert [rule.priority for rule in rules] == list(range(len(rules)))
    for rule in rules:
        category_rows = [row for row in train_rows if row["label"] == rule.category]
        assert 1 <= len(set(rule.keywords)) == len(rule.keywords) <= 100
        assert all(
            sum(keyword in row["match_text"] for row in category_rows) >= 2
            for keyword in rule.keywords
        )
        assert rule.is_income == (
            sum(row["debit"] is None for row in category_rows) > len(category_rows) / 2
        )

    def get_first_matching_category(text):
        return next(
            (
                rule.category
                for rule in rules
                if any(keyword in text for keyword in rule.keywords)
            ),
            None,
        )

    assert sum(
        get_first_matching_category(row["match_text"]) == row["label"]
        for row in test_rows
    ) >= 0.8 * len(test_rows)

    inputs = Inputs(spark, sample_dir)
    learn_rule_file(
        inputs.ledger(), with_wrong_test_labels(inputs), CUTOFF, str(tmp_path), "07"
    )
    (path,) = tmp_path.glob("*/KatMap07.json")
    written_rules = [
        (category, body["Stichworte"])
        for category, body in json.loads(path.read_bytes()).items()
    ]
    assert written_rules == [(rule.category, rule.keywords) for rule in rules]


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    actual_expenses = Counter()
    for row in compute_labelled_rows(sample_dir):
        actual_expenses[get_account_key(row), row["year_month"]] -= row["debit"] or 0
    forecast = learned.monthly_expense_forecast(spark, sample_dir).collect()
    accounts_with_history = {
        account for account, month in actual_expenses if month < "2024"
    }
    assert to_multiset(row[:4] for row in forecast) == to_multiset(
        (*account, f"2024/0{month}")
        for account in accounts_with_history
        for month in (1, 2, 3)
    )
    assert all(
        row.naive_expense == actual_expenses[get_account_key(row), "2023/12"]
        for row in forecast
    )

    def sum_absolute_errors(column):
        return sum(
            abs(
                float(row[column])
                - float(actual_expenses[get_account_key(row), row.year_month])
            )
            for row in forecast
        )

    assert sum_absolute_errors("forecast_expense") < 0.9 * sum_absolute_errors(
        "naive_expense"
    )


def test_forecast_counts_empty_months_and_uses_only_data_before_cutoff(spark):
    bookings_df = ledger(
        spark,
        make_booking("2023-10-31", debit="-10"),
        make_booking("2023-12-01", debit="-9000"),
        make_booking("2024-01-01", debit="-500"),
        make_booking("2019-01-01", credit="1", sub_account="01"),
        make_booking("2023-12-01", debit="7", sub_account="02"),
        make_booking("2024-01-01", debit="-1", sub_account="03"),
    )
    forecast_df = forecast_expenses(bookings_df, CUTOFF, months=1)
    assert values(
        forecast_df,
        "sub_account",
        "year_month",
        "history_months",
        "naive_expense",
        "forecast_expense",
    ) == [
        ("00", "2024/01", 3, Decimal(9000), 10.0),
        ("01", "2024/01", 60, Decimal(0), 0.0),
        ("02", "2024/01", 1, Decimal(-7), 0.0),
    ]


def test_segments_are_compact_and_report_distance_to_centroid(spark, sample_dir):
    spending_by_account = defaultdict(Counter)
    for row in compute_labelled_rows(sample_dir):
        if (row["debit"] or 0) < 0:
            spending_by_account[get_account_key(row)][row["category"]] -= row["debit"]
    result = learned.account_spending_segments(spark, sample_dir).collect()
    assert to_multiset(row[:5] for row in result) == to_multiset(
        (*account, spending.total(), max(sorted(spending), key=spending.get))
        for account, spending in spending_by_account.items()
    )

    categories = sorted(set().union(*spending_by_account.values()))
    profiles = np.array(
        [
            [
                spending_by_account[row[:3]][category] / row.total_spent
                for category in categories
            ]
            for row in result
        ],
        float,
    )
    segment_ids, assignments = np.unique(
        [row.segment for row in result], return_inverse=True
    )
    centroids = np.array(
        [profiles[assignments == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), assignments]
    assert set(segment_ids) <= set(range(8))
    assert [row.distance for row in result] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.3 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_identical_profiles_share_a_segment(spark):
    bookings_df = ledger(
        spark,
        make_booking(debit="-1"),
        make_booking(debit="-7", sub_account="01"),
        make_booking(sub_account="02"),
    )
    segments_df = cluster_accounts_by_spending(
        bookings_df.withColumn("category", lit("a"))
    )
    assert values(segments_df, "sub_account", "segment", "distance") == [
        ("00", 0, 0.0),
        ("01", 0, 0.0),
    ]


def test_clustering_supports_over_1000_categories(spark):
    rows = [
        make_booking(debit="-1", purpose=str(i), sub_account=f"0{i % 2}")
        for i in range(1_001)
    ]
    segments_df = cluster_accounts_by_spending(
        ledger(spark, *rows).withColumn("category", col("purpose"))
    )
    assert values(segments_df, "total_spent", "distance") == [(500, 0.0), (501, 0.0)]


def test_classifier_uses_rare_token_in_large_vocabulary(spark):
    words = ["".join(letters) for letters in product("abcdefghijklmnopqrstu", repeat=4)]
    filler_rows = [
        make_booking(purpose=" ".join(words), currency=label) for label in "ab"
    ]
    train_df = ledger(
        spark,
        *filler_rows,
        make_booking(iban="RARE", currency="a"),
        make_booking(iban="OTHER", currency="b"),
    )
    model = train_classifier(train_df.withColumn("label", col("currency")))
    predictions_df = predict_categories(
        ledger(spark, make_booking(iban="RARE"), make_booking(iban="OTHER")), model
    )
    assert values(predictions_df, "iban", "predicted_category") == [
        ("OTHER", "b"),
        ("RARE", "a"),
    ]


def test_scoring_reports_reason_for_each_anomaly_type(spark):
    first_mondays = [
        date(2023, month, 1 + -date(2023, month, 1).weekday() % 7)
        for month in range(1, 13)
    ]
    history_df = ledger(
        spark,
        *(make_booking(str(day), debit="-800", iban="RENT") for day in first_mondays),
    )
    new_df = ledger(
        spark,
        make_booking("2024-02-05", debit="-800", iban="RENT", purpose="usual"),
        make_booking("2024-02-05", debit="-8000", iban="RENT", purpose="amount"),
        make_booking("2024-02-18", debit="-800", iban="RENT", purpose="timing"),
        make_booking("2024-02-05", debit="-800", purpose="payee"),
        make_booking("2024-02-05", sub_account="01", purpose="no_history"),
    )
    scores = {row.purpose: row for row in score_bookings(new_df, history_df).collect()}
    assert scores.pop("usual").score < 0.2
    assert all(row.reason == purpose for purpose, row in scores.items())
    assert scores.pop("no_history").score == 0
    assert all(row.score > 2 for row in scores.values())

"""Machine learning queries over the ledger. Bookings on or after ``CUTOFF`` are held out as the test set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning.forecast import forecast_expenses
from tallyhouse.learning.habits import score_bookings
from tallyhouse.learning.segments import cluster_accounts_by_spending
from tallyhouse.operators.categories import with_amount
from tallyhouse.operators.merge import find_missing_bookings
from tallyhouse.plans import training
from tallyhouse.queries.inputs import Inputs
from tallyhouse.schema import DOWNLOAD_LINE_KEY, NON_KEY_COLUMNS
from tallyhouse.scratch import new_scratch_path

CUTOFF = date(2024, 1, 1)


def learned_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every booking using a classifier trained on the manual labels."""
    inputs = Inputs(spark, data_dir)
    output_folder = new_scratch_path(spark, "classifier")
    predictions = training.train_and_predict_categories(
        inputs.ledger(), inputs.table("category_labels"), CUTOFF, output_folder
    )
    return predictions.select(
        "booking_id", "label_use", "predicted_category", "confidence"
    )


def learned_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn ordered keyword rules that reproduce the manual labels, as a starting point for a rule file."""
    inputs = Inputs(spark, data_dir)
    output_folder = new_scratch_path(spark, "starter-rules")
    rules = training.learn_rule_file(
        inputs.ledger(), inputs.table("category_labels"), CUTOFF, output_folder
    )
    return rules.select("category", "priority", "is_income", "keywords")


def monthly_expense_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each account's expenses for the three months starting at the cutoff."""
    return forecast_expenses(Inputs(spark, data_dir).ledger(), CUTOFF)


def account_spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight segments by their spending distribution across categories."""
    return cluster_accounts_by_spending(Inputs(spark, data_dir).labelled())


def unusual_booking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score downloaded bookings not yet in the ledger against their account's history for anomaly review."""
    inputs = Inputs(spark, data_dir)
    new_bookings = find_missing_bookings(
        inputs.downloads().drop(*NON_KEY_COLUMNS), inputs.ledger()
    )
    return with_amount(score_bookings(new_bookings, inputs.ledger())).select(
        *DOWNLOAD_LINE_KEY,
        "booking_date",
        "counterparty",
        "purpose",
        "amount",
        "history_bookings",
        "payee_score",
        "amount_score",
        "timing_score",
        "score",
        "reason",
    )

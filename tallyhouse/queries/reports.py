"""Queries that label the ledger and aggregate it by day, month and category."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.bookings import year_month
from tallyhouse.operators import categories, merge, sketches, totals, trends
from tallyhouse.plans import reporting
from tallyhouse.queries.inputs import Inputs
from tallyhouse.schema import ACCOUNT_KEY
from tallyhouse.scratch import new_scratch_path


def booking_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each booking as an expense or income."""
    return categories.with_direction(Inputs(spark, data_dir).ledger()).select(
        "booking_id", "direction"
    )


def booking_match_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text that rules match against for each booking, for testing keywords."""
    return categories.with_match_text(Inputs(spark, data_dir).ledger()).select(
        "booking_id", "match_text"
    )


def booking_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month of each booking."""
    return categories.with_year_month(Inputs(spark, data_dir).ledger()).select(
        "booking_id", "year_month"
    )


def booking_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's signed amount as used in reports."""
    return categories.with_amount(Inputs(spark, data_dir).ledger()).select(
        "booking_id", "amount"
    )


def categorize_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with its direction, match text, category, month and signed amount."""
    labelled_df = Inputs(spark, data_dir).labelled()
    return labelled_df.select(
        "booking_id",
        *ACCOUNT_KEY,
        "direction",
        "match_text",
        "category",
        "year_month",
        "amount"
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum debits and credits by account and booking date."""
    return totals.compute_daily_totals(Inputs(spark, data_dir).ledger())


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum signed amounts by account, month, direction and category."""
    return Inputs(spark, data_dir).monthly()


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot income and expenses by category, with one column per ledger month."""
    inputs = Inputs(spark, data_dir)
    # Derive the pivot values from the dates alone to avoid a second labelling pass.
    months = sorted(
        month for (month,) in inputs.ledger().select(year_month()).distinct().collect()
    )
    return totals.build_category_pivot(inputs.monthly(), months)


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recategorize the ledger, write its reports, and return the pivot with one row per year."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "category-report")
    return reporting.category_report(
        inputs.ledger(),
        inputs.rules(),
        inputs.table("default_rules"),
        inputs.opening(),
        output_dir,
    )


def merged_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income and expenses by category and month after merging all downloads, without writing output."""
    inputs = Inputs(spark, data_dir)
    labelled_df = categories.label_bookings(
        merge.get_distinct_booking_keys(inputs.ledger(), inputs.downloads()),
        inputs.rules(),
    )
    return totals.build_yearly_pivot(totals.monthly_totals(labelled_df))


def category_totals_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category totals across all accounts, with subtotals by branch, month and direction."""
    return totals.compute_totals_with_margins(Inputs(spark, data_dir).monthly())


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly total with its prior-period values and running totals."""
    return trends.compute_category_trends(Inputs(spark, data_dir).monthly())


def unusual_category_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which an account's spending in a category is unusually high."""
    return trends.find_unusual_category_months(Inputs(spark, data_dir).monthly())


def pivot_balance_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's pivot total with its change in balance."""
    return totals.reconcile_pivot_balances(Inputs(spark, data_dir).ledger())


def mixed_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts by currency for accounts whose totals mix currencies."""
    return totals.compute_mixed_currency_totals(Inputs(spark, data_dir).ledger())


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct counterparties in each category, per month and overall."""
    return sketches.estimate_distinct_counterparties(Inputs(spark, data_dir).labelled())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate booking amount quantiles by direction and category."""
    return sketches.estimate_amount_quantiles(Inputs(spark, data_dir).labelled())

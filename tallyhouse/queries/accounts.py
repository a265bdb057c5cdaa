"""Queries for account balances and payment patterns."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import balances, payments
from tallyhouse.queries.inputs import Inputs


def closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balance after all ledger bookings."""
    inputs = Inputs(spark, data_dir)
    return balances.closing_balance(inputs.ledger(), inputs.opening())


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running balance after each booking."""
    inputs = Inputs(spark, data_dir)
    return balances.running_balance(inputs.ledger(), inputs.opening())


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's month-end balances, including months without bookings."""
    inputs = Inputs(spark, data_dir)
    return balances.month_end_balances(inputs.ledger(), inputs.opening())


def overdraft_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each account was overdrawn, and by how much."""
    inputs = Inputs(spark, data_dir)
    return balances.overdraft_periods(inputs.ledger(), inputs.opening())


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recurring payments, such as wages, rent and subscriptions, and their next due dates."""
    return payments.detect_recurring_payments(Inputs(spark, data_dir).ledger())


def direct_debit_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained price changes in direct-debit mandates."""
    return payments.detect_direct_debit_price_changes(Inputs(spark, data_dir).ledger())


def internal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transfers between a customer's own sub-accounts, which inflate both income and expenses."""
    return payments.match_internal_transfers(Inputs(spark, data_dir).ledger())


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds and returned debits to their original payments."""
    return payments.match_refunds(Inputs(spark, data_dir).ledger())

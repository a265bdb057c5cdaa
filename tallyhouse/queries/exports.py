"""Queries that write a CSV export and read it back."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.conversion import deduplicate_downloads
from tallyhouse.operators.totals import compute_daily_totals
from tallyhouse.queries.inputs import Inputs
from tallyhouse.schema import DOWNLOAD_KEY
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks import csv_exports
from tallyhouse.sinks.tables import write_ledger
from tallyhouse.sources.exports import read_export_lines


def store_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as a table partitioned by booking month."""
    ledger = Inputs(spark, data_dir).ledger()
    return write_ledger(ledger, new_scratch_path(spark, "ledger")).select(
        *ledger.columns
    )


def export_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's history as CSV, newest booking first."""
    output_folder = new_scratch_path(spark, "export-ledger")
    csv_exports.export_ledger(
        Inputs(spark, data_dir).ledger(),
        f"{output_folder}/csv",
        f"{output_folder}/quarantine",
    )
    return read_export_lines(spark, f"{output_folder}/csv")


def export_categorized_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's categorized bookings as CSV for use in spreadsheets."""
    output_folder = new_scratch_path(spark, "export-categorized")
    csv_exports.export_categorized(
        Inputs(spark, data_dir).labelled(),
        f"{output_folder}/csv",
        f"{output_folder}/quarantine",
    )
    return read_export_lines(spark, f"{output_folder}/csv")


def export_daily_totals_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each download's daily totals as CSV for verification."""
    output_folder = new_scratch_path(spark, "export-daily-totals")
    downloads = deduplicate_downloads(Inputs(spark, data_dir).downloads())
    csv_exports.export_daily_totals(
        compute_daily_totals(downloads, DOWNLOAD_KEY), output_folder
    )
    return read_export_lines(spark, output_folder, DOWNLOAD_KEY)


def export_pivot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's category-by-month pivot as CSV."""
    output_folder = new_scratch_path(spark, "export-pivot")
    csv_exports.export_pivot(
        Inputs(spark, data_dir).monthly(),
        f"{output_folder}/csv",
        f"{output_folder}/quarantine",
    )
    return read_export_lines(spark, f"{output_folder}/csv")

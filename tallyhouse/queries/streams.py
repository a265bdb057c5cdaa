"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tallyhouse.queries.inputs import Inputs
from tallyhouse.schema import ACCOUNT_BOOKING_KEY, BOOKING_COLUMNS, DOWNLOAD_LINE_KEY
from tallyhouse.scratch import new_scratch_path
from tallyhouse.streaming import ledger, totals


def ingest_statement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest statement files as a stream and return the resulting ledger."""
    output_dir = new_scratch_path(spark, "ingest")
    ledger.ingest_stream(
        Inputs(spark, data_dir).stream("statement_files"), output_dir
    ).awaitTermination()
    return (
        ledger.ingested_ledger(spark, output_dir)
        .read()
        .select(*ACCOUNT_BOOKING_KEY, "customer_ref")
    )


def stream_merge_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed downloads into the imported ledger, and return the earliest record of each new booking."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream-merge")
    ledger.merge_download_stream(
        inputs.stream("download_rows"), inputs.ledger(), output_dir
    ).awaitTermination()
    ledger_df = ledger.merged_ledger(spark, output_dir).read()
    return ledger_df.where(isnull("booking_id")).select(
        *DOWNLOAD_LINE_KEY, *BOOKING_COLUMNS
    )


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly category totals over deduplicated bookings from the ledger and streamed downloads."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream-totals")
    totals.track_monthly_totals(
        inputs.stream("download_rows"), inputs.ledger(), inputs.rules(), output_dir
    ).awaitTermination()
    return totals.monthly_totals_table(spark, output_dir).read()


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and return each account's balance and latest booking."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream-balances")
    totals.track_balances(
        inputs.stream("ledger_bookings"), inputs.opening(), output_dir
    ).awaitTermination()
    return totals.balances_table(spark, output_dir).read()


def stream_download_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether downloads that cover the same day have matching daily totals."""
    output_dir = new_scratch_path(spark, "stream-verification")
    totals.track_download_agreement(
        Inputs(spark, data_dir).stream("statement_files"), output_dir
    ).awaitTermination()
    return totals.verification_table(spark, output_dir).read().drop("file_path")

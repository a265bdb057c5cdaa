"""Queries that merge downloaded rows into the ledger or audit the merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallyhouse.operators import conversion, merge, merge_audit, totals
from tallyhouse.plans import consolidation, corrections
from tallyhouse.queries.inputs import Inputs
from tallyhouse.schema import ACCOUNT_KEY, BOOKING_COLUMNS, DOWNLOAD_LINE_KEY
from tallyhouse.scratch import materialized, new_scratch_path
from tallyhouse.sinks.quarantine import quarantine_table

_LINEAGE_COLUMNS = ("booking_id", "downloaded_at", "line_no")


def type_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates and decimal amounts of each downloaded row, with a reject reason for failures."""
    return conversion.type_bookings(
        Inputs(spark, data_dir).table("download_rows").distinct()
    )


def append_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ledger with all valid downloaded rows, without deduplicating."""
    inputs = Inputs(spark, data_dir)
    return merge.append_bookings(inputs.ledger(), inputs.downloads()).select(
        *ACCOUNT_KEY, *BOOKING_COLUMNS, *_LINEAGE_COLUMNS
    )


def dedupe_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ledger, keeping the first occurrence of each booking."""
    return merge.dedupe_bookings(Inputs(spark, data_dir).ledger())


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's position within its account, ordered from newest to oldest."""
    return merge.with_recency_position(
        Inputs(spark, data_dir)
        .ledger()
        .select("booking_id", *ACCOUNT_KEY, "booking_date")
    )


def consolidate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger from the existing ledger and all downloads, and return the stored result."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "consolidate")
    ledger_df = consolidation.rebuild_ledger(
        inputs.ledger(),
        inputs.table("download_rows"),
        f"{output_dir}/ledger",
        f"{output_dir}/quarantine",
    )
    return ledger_df.select(*ACCOUNT_KEY, *BOOKING_COLUMNS, *_LINEAGE_COLUMNS)


def incremental_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge downloads into a stored ledger one quarter at a time, and return the inserted rows."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "incremental-merge")
    ledger_df = consolidation.merge_by_quarter(
        inputs.ledger(),
        inputs.table("download_rows"),
        f"{output_dir}/ledger",
        f"{output_dir}/quarantine",
    )
    return ledger_df.where(isnotnull("merge_round")).select(
        *DOWNLOAD_LINE_KEY, *BOOKING_COLUMNS, "merge_round"
    )


def rebook_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all downloads, reprocess the quarantined rows, and return each quarantined row's outcome."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "rebook")
    consolidation.rebuild_ledger(
        inputs.ledger(),
        inputs.table("download_rows"),
        f"{output_dir}/ledger",
        f"{output_dir}/quarantine",
    )
    return corrections.reprocess_quarantine(
        spark, f"{output_dir}/ledger", f"{output_dir}/quarantine"
    )


def withdraw_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all downloads, roll back those with rejected rows, and return the outcome of their bookings."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "withdraw")
    consolidation.rebuild_ledger(
        inputs.ledger(),
        inputs.table("download_rows"),
        f"{output_dir}/ledger",
        f"{output_dir}/quarantine",
    )
    rejected_df = quarantine_table(spark, f"{output_dir}/quarantine").read()
    return corrections.roll_back_downloads(
        f"{output_dir}/ledger", rejected_df, inputs.downloads()
    )


def consolidate_keeping_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ledger and downloads, preserving identical payments listed in the same source."""
    inputs = Inputs(spark, data_dir)
    merged_df = merge.consolidate_keeping_source_duplicates(
        inputs.ledger(), materialized(inputs.downloads().distinct())
    )
    return merged_df.select(
        *ACCOUNT_KEY, *BOOKING_COLUMNS, "occurrence", *_LINEAGE_COLUMNS
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, sums and date ranges per account for the history, downloads and merged ledger."""
    inputs = Inputs(spark, data_dir)
    return totals.compute_control_totals_by_stage(inputs.ledger(), inputs.downloads())


def reconcile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the merge's input rows with their outcomes for each account."""
    inputs = Inputs(spark, data_dir)
    return merge_audit.trace_merge_rows(
        inputs.ledger(), conversion.type_bookings(inputs.table("download_rows"))
    )


def download_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each download overlaps with earlier data and how much is new."""
    inputs = Inputs(spark, data_dir)
    return merge_audit.compute_download_overlap(inputs.ledger(), inputs.downloads())


def collapsed_bookings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legitimate identical payments that the merge deduplicates, and the amount lost."""
    return merge_audit.find_collapsed_duplicates(Inputs(spark, data_dir).downloads())


def merge_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that the merge discards when a later duplicate differs in non-key columns."""
    inputs = Inputs(spark, data_dir)
    return merge_audit.find_field_conflicts(inputs.ledger(), inputs.downloads())


def reworded_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings that the merge double-counts because the bank changed their text."""
    inputs = Inputs(spark, data_dir)
    return merge_audit.find_reworded_duplicates(inputs.ledger(), inputs.downloads())


def vanished_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bookings that no longer appear in the bank's downloads."""
    inputs = Inputs(spark, data_dir)
    return merge_audit.find_bookings_missing_from_downloads(
        inputs.ledger(), inputs.downloads()
    )


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously reported monthly totals that are changed by late-arriving bookings."""
    inputs = Inputs(spark, data_dir)
    return merge_audit.find_restated_months(
        inputs.ledger(), inputs.downloads(), inputs.rules()
    )

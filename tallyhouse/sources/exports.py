"""Readers for the CSV exports written by this library."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_remove,
    col,
    decode,
    get,
    posexplode,
    regexp_extract,
    row_number,
    substring_index,
    when,
)

from tallyhouse.functions.bookings import null_to_zero
from tallyhouse.functions.delimited import LATIN_1, split_lines
from tallyhouse.functions.text import percent_decode
from tallyhouse.layouts import HOME_BANK
from tallyhouse.operators.columns import with_columns_once
from tallyhouse.operators.conversion import type_bookings
from tallyhouse.operators.skew import broadcast_if_small, get_shuffle_partitions
from tallyhouse.schema import ACCOUNT_KEY, ACCOUNT_TYPES, ARRIVAL_TYPES, BOOKING_COLUMNS
from tallyhouse.sinks import csv_files
from tallyhouse.sinks.folders import VersionedFolder

_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*c(\d+)\.csv\z"

# Spark's default file open cost of 4 MB would create a task for every few accounts.
_OPEN_COST = "32k"


def read_export_lines(
    spark: SparkSession, export_dir: str, partition_columns: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Read each CSV in the latest export as rows with a 1-based ``line_no`` and ``line_text``.

    Lines are numbered across part files, and only the first part's header is kept.
    """
    scan_df = _scan_small_files(spark, VersionedFolder(spark, export_dir).latest())
    files_df = with_columns_once(
        scan_df, **{name: _extract_partition_value(name) for name in partition_columns}
    )

    part_order = (
        regexp_extract("path", _PART_FILE_PATTERN, group_index).cast("bigint")
        for group_index in (1, 2)
    )
    # The scan's task count scales with file size, which gives far too many tasks when only paths are read.
    paths_df = files_df.select("path", *partition_columns).coalesce(
        get_shuffle_partitions(files_df)
    )
    parts_df = paths_df.select(
        "path",
        (
            row_number().over(
                Window.partitionBy(*partition_columns).orderBy(*part_order)
            )
            - 1
        ).alias("part"),
    )
    lines = array_remove(split_lines(decode("content", LATIN_1)), "")
    line_no = col("part").cast("bigint") * csv_files.PART_LINES + col("offset") + 1
    return (
        files_df.join(broadcast_if_small(parts_df.where("part > 0")), "path", "left")
        .select(
            *partition_columns,
            null_to_zero("part").alias("part"),
            posexplode(lines).alias("offset", "line_text"),
        )
        .where("part = 0 OR offset > 0")
        .select(*partition_columns, line_no.alias("line_no"), "line_text")
    )


def _scan_small_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the files under ``input_dir`` as binary files, packing many into each task."""
    # The open cost is a session-level setting, so use a separate session to avoid affecting other scans.
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    scan_session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST)
    # Tasks parse the partition values from the paths, because partition discovery would do so in a single thread.
    scan_df = (
        scan_session.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    # A union uses the session of its left side, so this binds the result to the caller's session.
    return spark.createDataFrame([], scan_df.schema).limit(0).union(scan_df)


def _extract_partition_value(column: str) -> Column:
    """Extract a partition value from the ``column=value`` directory in a file's path."""
    escaped_value = substring_index(substring_index("path", f"/{column}=", -1), "/", 1)
    decoded_value = when(escaped_value == csv_files.NO_VALUE, "").otherwise(
        percent_decode(escaped_value)
    )
    return decoded_value.try_cast((ACCOUNT_TYPES | ARRIVAL_TYPES)[column])


def read_ledger_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest ledger export as typed bookings with their ``line_no`` and ``reject_reason``."""
    lines_df = read_export_lines(spark, export_dir).where(col("line_no") > 1)
    split_df = with_columns_once(
        lines_df, fields=HOME_BANK.split_fields(col("line_text"))
    )
    fields = (
        get("fields", index).alias(name) for index, name in enumerate(BOOKING_COLUMNS)
    )
    return type_bookings(split_df.select(*ACCOUNT_KEY, "line_no", *fields))

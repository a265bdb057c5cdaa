"""Classify and catalog statement files by file name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    regexp_replace,
    split,
    substring_index,
    when,
)

from tallyhouse.layouts import HOME_BANK, HOME_LAYOUT, Banks
from tallyhouse.operators.columns import with_columns_once
from tallyhouse.operators.skew import join_summary
from tallyhouse.schema import ACCOUNT_KEY, HISTORY_SUFFIX

KIND_HISTORY = "history"
KIND_DOWNLOAD = "download"
OTHER = "other"

# Input file names: <prefix>_<branch>_<account><sub-account>_, then "Alle" or the download timestamp, then ".csv".
_HISTORY_FILE_SUFFIX = f"_{HISTORY_SUFFIX}.csv"
_INPUT_NAME_PATTERN = r"\A[^_]*_\d{3}_\d{9}_(?:Alle|(?!0000)\d{8}_\d{4}[0-5]\d)\.csv\z"
_DOWNLOAD_TIME_PATTERN = r"(?s).*_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.csv"


def with_file_size(files_df: DataFrame) -> DataFrame:
    """Add ``size_bytes`` if it is missing. Reusing an existing column avoids reading the file content."""
    return (
        files_df
        if "size_bytes" in files_df.columns
        else files_df.selectExpr("*", "bigint(length(content)) AS size_bytes")
    )


def classify_files(files_df: DataFrame, banks: Banks = HOME_BANK) -> DataFrame:
    """Add ``kind``, ``layout_no``, the account key and ``downloaded_at``, parsed from ``file_path``.

    A file is a history or a download if its name matches the input pattern and has a known bank prefix.
    Any other file, such as an earlier export, gets kind ``other`` and nulls in the other added columns.
    """
    file_name = substring_index("file_path", "/", -1)
    name_parts = split(file_name, "_")
    layout_no = banks.layout_no(get(name_parts, 0))
    downloaded_at = regexp_replace(
        file_name, _DOWNLOAD_TIME_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    kind = (
        when(layout_no.isNull() | ~file_name.rlike(_INPUT_NAME_PATTERN), OTHER)
        .when(file_name.endswith(_HISTORY_FILE_SUFFIX), KIND_HISTORY)
        .when(downloaded_at.isNotNull(), KIND_DOWNLOAD)
        .otherwise(OTHER)
    )
    is_input = col("kind") != OTHER
    return with_columns_once(files_df, kind=kind).withColumns(
        {
            "layout_no": when(is_input, layout_no),
            "branch": when(is_input, get(name_parts, 1)),
            "account_no": when(is_input, get(name_parts, 2).substr(1, 7)),
            "sub_account": when(is_input, get(name_parts, 2).substr(8, 2)),
            "downloaded_at": when(col("kind") == KIND_DOWNLOAD, downloaded_at),
        }
    )


def normalize_for_common_ledger(lines_df: DataFrame) -> DataFrame:
    """Normalize lines from multiple banks for a single ledger. History files are kept only for the home bank.

    Account numbers can collide across banks, so other banks' ``branch`` values are prefixed, as in ``Prefix_123``.
    """
    prefix = substring_index(substring_index("file_path", "/", -1), "_", 1)
    is_home_bank = prefix == HOME_LAYOUT.file_prefix
    branch = when(is_home_bank, col("branch")).otherwise(
        concat_ws("_", prefix, "branch")
    )
    return lines_df.where(is_home_bank | (col("kind") == KIND_DOWNLOAD)).withColumn(
        "branch", branch
    )


def with_file_prefix(df: DataFrame) -> DataFrame:
    """Split the ``branch`` from ``normalize_for_common_ledger`` into a leading ``file_prefix`` column and ``branch``."""
    is_other_bank = col("branch").contains("_")
    prefix = when(is_other_bank, substring_index("branch", "_", 1)).otherwise(
        HOME_LAYOUT.file_prefix
    )
    return df.select(prefix.alias("file_prefix"), "*").withColumn(
        "branch", substring_index("branch", "_", -1)
    )


def build_statement_catalog(files_df: DataFrame, banks: Banks = HOME_BANK) -> DataFrame:
    """Return one row per file with its kind, account, history file name and whether that history file exists."""
    name_stem = substring_index(substring_index("file_path", "/", -1), "_", 3)
    history_name = when(
        col("kind") != OTHER, concat(name_stem, lit(_HISTORY_FILE_SUFFIX))
    )
    classified_df = classify_files(with_file_size(files_df), banks).withColumn(
        "history_name", history_name
    )
    histories_df = classified_df.where(col("kind") == KIND_HISTORY).select(
        "history_name", lit(True).alias("found")
    )
    return join_summary(
        classified_df, histories_df.distinct(), ["history_name"], "left"
    ).select(
        "file_path",
        "kind",
        *ACCOUNT_KEY,
        "downloaded_at",
        "history_name",
        when(col("kind") != OTHER, isnotnull("found")).alias("has_history"),
        "size_bytes",
    )

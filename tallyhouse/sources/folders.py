"""Read a working folder on any Hadoop file system into DataFrames with one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_replace,
    substring_index,
    try_validate_utf8,
)

from tallyhouse.filesystem import list_input_files, list_names_descending
from tallyhouse.functions.text import percent_decode
from tallyhouse.sources.rule_files import FILE_GLOB
from tallyhouse.sources.tables import MAX_FILE_AGE_OPTIONS, empty_table

LARGE_FILE_BYTES = 32 * 2**20

_EXPORT_PART_PATTERN = r"/sub_account=[^/]*/part-[^/]*\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_COLUMNS = ("path AS file_path", "length AS size_bytes", "content")
_STATEMENT_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def read_statement_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_path``, ``size_bytes``, ``content`` and ``in_ranges`` for every CSV file under a folder.

    Large files have null content and are flagged ``in_ranges``, so the statement readers split them across
    tasks. Raises ``ValueError`` if the folder contains an export, whose bookings would otherwise be skipped.
    """
    scan_df = (
        spark.read.format("binaryFile").options(**_STATEMENT_READ_OPTIONS).load(folder)
    )
    normalized_path = regexp_replace(percent_decode(col("uri")), "^([^/]*:)///", "$1/")
    paths_df = list_input_files(scan_df).select(normalized_path.alias("path"))
    export_part = paths_df.where(col("path").rlike(_EXPORT_PART_PATTERN)).first()
    if export_part is not None:
        raise ValueError(
            f"{export_part.path} is part of an export. To go on from a run, use its output folder again."
        )

    max_bytes = min(
        LARGE_FILE_BYTES, int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    )
    is_large = col("length") > max_bytes
    small_files_df = scan_df.where(~is_large).selectExpr(
        *_FILE_COLUMNS, "false AS in_ranges"
    )
    large_files_df = scan_df.where(is_large).selectExpr(
        "path", "length", "NULL", "true"
    )
    empty_files_df = paths_df.join(scan_df, "path", "left_anti").selectExpr(
        "path", "0", "X''", "false"
    )
    return small_files_df.union(large_files_df).union(empty_files_df)


def stream_statement_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 100_000
) -> DataFrame:
    """Stream each non-empty CSV file under a folder once, as a single row."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.options(
        **_STATEMENT_READ_OPTIONS,
        **MAX_FILE_AGE_OPTIONS,
        maxFilesPerTrigger=max_files_per_trigger,
    ).load(folder)
    return files_df.selectExpr(*_FILE_COLUMNS)


def read_rule_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name`` and ``content`` of a folder's top-level rule files; content is null if empty or not UTF-8."""
    # List the files separately because the scan skips empty ones. There are at most 100 names.
    file_names = list(list_names_descending(spark, folder, FILE_GLOB))
    if not file_names:
        return empty_table(spark, "rule_files")
    files_df = spark.read.format("binaryFile").load(
        [f"{folder}/{name}" for name in file_names]
    )
    contents_df = files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
    )
    return (
        spark.range(1)
        .select(explode(lit(file_names)).alias("file_name"))
        .join(contents_df, "file_name", "left")
    )

"""Read the input tables of a data folder, each stored as ``<name>.parquet`` with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import (
    ACCOUNT_TYPES,
    BOOKING_COLUMNS,
    BOOKING_TYPES,
    MONEY_TYPE,
    to_ddl,
)

# By default, a file stream skips late-arriving files with a timestamp over a week old.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_FILE_SCHEMA = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "content": "binary",
}
_RULE_SCHEMA = {
    "sub_account": "string",
    "priority": "int",
    "category": "string",
    "is_income": "boolean",
    "keywords": "array<string>",
}

TABLE_SCHEMAS = {
    "ledger_bookings": {"booking_id": "bigint"} | ACCOUNT_TYPES | BOOKING_TYPES,
    "download_rows": (
        ACCOUNT_TYPES
        | {"downloaded_at": "timestamp_ntz", "line_no": "int"}
        | dict.fromkeys(BOOKING_COLUMNS, "string")
    ),
    "statement_files": _FILE_SCHEMA,
    "other_bank_files": _FILE_SCHEMA,
    "bank_layouts": {
        "file_prefix": "string",
        "charset_name": "string",
        "field_separator": "string",
        "decimal_mark": "string",
        "thousands_mark": "string",
        "date_pattern": "string",
        "preamble_lines": "int",
        "footer_lines": "int",
        "header_map": "array<struct<header: string, column_name: string>>",
    },
    "category_rules": _RULE_SCHEMA,
    "default_rules": _RULE_SCHEMA,
    "rule_files": {"file_name": "string", "content": "string"},
    "opening_balances": ACCOUNT_TYPES | {"opening_balance": MONEY_TYPE},
    "category_labels": {"booking_id": "bigint", "category": "string"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a folder of files."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 2**38
) -> DataFrame:
    """Stream a table as files are added to it, in micro-batches of about ``max_bytes_per_trigger``."""
    # A file stream treats a plain path as a directory; a glob pattern can also match a single file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).options(
        **MAX_FILE_AGE_OPTIONS, maxBytesPerTrigger=max_bytes_per_trigger
    )
    return reader.parquet(path_glob)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, as a placeholder for an optional input."""
    return spark.createDataFrame([], to_ddl(TABLE_SCHEMAS[name])).limit(0)

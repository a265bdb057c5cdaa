"""Quarantine for rows that cannot be booked or exported, to prevent silent data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallyhouse.schema import ACCOUNT_TYPES, ARRIVAL_TYPES
from tallyhouse.sinks.tables import VersionedTable

QUARANTINE_TYPES = (
    ACCOUNT_TYPES | ARRIVAL_TYPES | {"line_text": "string", "reject_reason": "string"}
)


class RejectedRowsError(ValueError):
    """Raised when rows are rejected and no quarantine directory is configured."""


def quarantine_table(spark: SparkSession, quarantine_dir: str) -> VersionedTable:
    """Return the table of rejected rows with their source position, raw text and reject reason."""
    return VersionedTable(spark, quarantine_dir, QUARANTINE_TYPES)


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a ``reject_reason``, deduplicated across repeated deliveries."""
    columns = [name for name in QUARANTINE_TYPES if name in df.columns]
    return df.where(isnotnull("reject_reason")).select(*columns).distinct()


def quarantine_rejected_rows(df: DataFrame, quarantine_dir: str | None) -> None:
    """Write rejected rows to the quarantine. If ``quarantine_dir`` is None, raise on any rejected row."""
    if quarantine_dir is not None:
        quarantine_table(df.sparkSession, quarantine_dir).replace(rejected_rows(df))
        return
    sample_row = rejected_rows(df).drop("line_text").first()
    if sample_row is not None:
        raise RejectedRowsError(
            f"Rows were rejected and no quarantine folder is given, such as {sample_row.asDict()}"
        )

"""Merge overlapping statements into a single deduplicated ledger.

Spark rows are unordered, so the first occurrence of a booking is determined by whichever
``ARRIVAL_COLUMNS`` are present. Results are deterministic regardless of partitioning.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.bookings import booking_month
from tallyhouse.operators.skew import (
    keep_first_per_group,
    get_shuffle_partitions,
    with_row_number,
)
from tallyhouse.schema import (
    ACCOUNT_KEY,
    ACCOUNT_BOOKING_KEY,
    ARRIVAL_COLUMNS,
    BOOKING_TYPES,
    BOOKING_KEY,
)

_MIN_MONTHS_FOR_FULL_PARALLELISM = 8


class MergeValidationError(ValueError):
    """Raised when merge inputs are incompatible or rows are lost during a merge."""


def get_arrival_order_columns(bookings: DataFrame) -> list[str]:
    """Return the available columns that sort bookings by arrival, earliest first."""
    return [name for name in ("is_new", *ARRIVAL_COLUMNS) if name in bookings.columns]


def validate_booking_schema(**dfs: DataFrame) -> None:
    """Raise unless each DataFrame has the 18 booking columns with their declared types."""
    for label, df in dfs.items():
        actual_types = dict(df.dtypes)
        invalid_columns = [
            name
            for name, data_type in BOOKING_TYPES.items()
            if actual_types.get(name) != data_type
        ]
        if invalid_columns:
            raise MergeValidationError(
                f"The {label} rows lack or mistype these columns: {', '.join(invalid_columns)}"
            )


def append_bookings(history: DataFrame, new: DataFrame) -> DataFrame:
    """Union both inputs by column name, adding an ``is_new`` flag that sorts history rows first."""
    validate_booking_schema(history=history, new=new)
    return history.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True)), allowMissingColumns=True
    )


def dedupe_bookings(bookings: DataFrame, key: Sequence[str] = BOOKING_KEY) -> DataFrame:
    """Deduplicate bookings within each account, keeping the first occurrence.

    Distinct payments with identical keys are also collapsed; add columns to ``key`` to preserve them.
    """
    return keep_first_per_group(
        bookings, (*ACCOUNT_KEY, *key), get_arrival_order_columns(bookings)
    )


def get_distinct_booking_keys(*dfs: DataFrame) -> DataFrame:
    """Return the distinct account and booking keys. Cheaper than a merge when only keys are needed."""
    return reduce(
        DataFrame.union, (df.select(*ACCOUNT_BOOKING_KEY) for df in dfs)
    ).distinct()


def consolidate(
    history: DataFrame, new: DataFrame, key: Sequence[str] = BOOKING_KEY
) -> DataFrame:
    """Merge new rows into the history. Existing rows take precedence, so the merge is idempotent."""
    return dedupe_bookings(append_bookings(history, new), key).drop("is_new")


def _repartition_by_month(bookings: DataFrame) -> DataFrame:
    """Add ``month`` and a hash ``bucket`` of the key, then repartition by both."""
    bucket = pmod(
        xxhash64(*ACCOUNT_BOOKING_KEY),
        lit(-(-get_shuffle_partitions(bookings) // _MIN_MONTHS_FOR_FULL_PARALLELISM)),
    )
    return bookings.withColumns(
        {"month": booking_month(), "bucket": bucket}
    ).repartition("month", "bucket")


def get_distinct_keys_by_month(bookings: DataFrame) -> DataFrame:
    """Like ``get_distinct_booking_keys``, but with only a few months per task for a month-partitioned write."""
    return (
        _repartition_by_month(bookings.select(*ACCOUNT_BOOKING_KEY))
        .distinct()
        .drop("month", "bucket")
    )


def consolidate_by_month(history: DataFrame, new: DataFrame) -> DataFrame:
    """Like ``consolidate``, but with a ``copies`` count per booking and only a few months per task.

    A single shuffle on month and hash bucket serves both the merge and a month-partitioned write.
    """
    partitioned = _repartition_by_month(append_bookings(history, new).drop("copies"))
    group_key = ("month", "bucket", *ACCOUNT_BOOKING_KEY)
    return keep_first_per_group(
        partitioned,
        group_key,
        get_arrival_order_columns(partitioned),
        copies=count("*"),
    ).drop("month", "bucket", "is_new")


def find_missing_bookings(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first occurrence of each new booking that is not in ``existing``.

    Existing keys sort first during deduplication, so a single shuffle both deduplicates the new rows
    and acts as an anti join. Rows are sorted only after that shuffle, so task memory scales with the
    size of a shuffle partition rather than that of a decompressed input split.
    """
    existing_keys = existing.select(*ACCOUNT_BOOKING_KEY, lit(False).alias("is_new"))
    candidates = new.withColumn("is_new", lit(True)).unionByName(
        existing_keys, allowMissingColumns=True
    )
    return (
        dedupe_bookings(candidates.repartition(*ACCOUNT_BOOKING_KEY))
        .where("is_new")
        .drop("is_new")
    )


def consolidate_keeping_source_duplicates(
    history: DataFrame, new: DataFrame
) -> DataFrame:
    """Merge and deduplicate across sources, preserving identical payments within a single source.

    Duplicates within a source get an ``occurrence`` number, which extends the deduplication key.
    ``new`` must contain each download line only once.
    """
    combined = append_bookings(history, new)
    source_columns = [
        name
        for name in ("is_new", "downloaded_at", "file_path")
        if name in combined.columns
    ]
    with_source = combined.withColumn(
        "download", when(col("is_new"), struct(*source_columns))
    )
    numbered = with_row_number(
        with_source,
        (*ACCOUNT_BOOKING_KEY, "download"),
        get_arrival_order_columns(combined),
        "occurrence",
    )
    return dedupe_bookings(
        numbered.drop("download"), (*BOOKING_KEY, "occurrence")
    ).drop("is_new")


def with_recency_position(bookings: DataFrame) -> DataFrame:
    """Add a per-account row number, ``position``, ordered by booking date descending, then by arrival."""
    return with_row_number(
        bookings,
        ACCOUNT_KEY,
        [desc("booking_date"), *get_arrival_order_columns(bookings)],
        "position",
    )


def count_rows_by_account(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per account, with one count column per DataFrame, named after its key in ``dfs``."""
    tagged = (
        df.select(*ACCOUNT_KEY, lit(index).alias("table"))
        for index, df in enumerate(dfs.values())
    )
    counts = (
        count_if(col("table") == index).alias(name) for index, name in enumerate(dfs)
    )
    return reduce(DataFrame.union, tagged).groupBy(*ACCOUNT_KEY).agg(*counts)


def reconcile_merge(
    history: DataFrame, new: DataFrame, combined: DataFrame, **extra_dfs: DataFrame
) -> DataFrame:
    """Reconcile row counts per account; ``ok`` means ``combined`` has as many rows as both inputs together.

    Row counts for ``extra_dfs`` are also included. Raises if the booking schemas do not match.
    """
    validate_booking_schema(history=history, new=new, combined=combined)
    counts = count_rows_by_account(
        {
            "history_rows": history,
            "new_rows": new,
            "combined_rows": combined,
            **extra_dfs,
        }
    )
    return counts.withColumn(
        "ok", col("combined_rows") == col("history_rows") + col("new_rows")
    )

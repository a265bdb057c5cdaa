"""Versioned Parquet tables with atomic writes, including the stored ledger."""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, max_by, struct, when, xxhash64

from tallyhouse.filesystem import get_folder_size_bytes
from tallyhouse.functions.bookings import booking_month
from tallyhouse.schema import (
    ACCOUNT_BOOKING_KEY,
    ACCOUNT_TYPES,
    ARRIVAL_TYPES,
    BOOKING_TYPES,
    to_ddl,
)
from tallyhouse.scratch import materialize
from tallyhouse.sinks.folders import (
    FULL_SNAPSHOT_LABEL,
    VersionedFolder,
    get_version_label,
    get_version_number,
)

MAX_LOOSE_CHANGES = 32
MAX_BROADCAST_HASHES = 1_000_000

# "copies" is the number of rows deduplicated into a booking in the last full merge.
LEDGER_TYPES = (
    ACCOUNT_TYPES
    | BOOKING_TYPES
    | ARRIVAL_TYPES
    | {"merge_round": "string", "copies": "bigint"}
)

# A compacted version labelled "merged-after-N" supersedes all versions between N and itself.
_COMPACTED_LABEL_PREFIX = "merged-after-"


class VersionedTable:
    """A merge-on-read table consisting of the latest full snapshot and the deltas written since.

    ``types`` defines the schema; columns missing from a write are stored as null. If ``month``, a
    numeric column expression, is given, files are partitioned by it. If ``key`` is given, a row
    in a later delta replaces earlier rows with the same key, which makes ``write_change``
    an upsert whose cost scales with the size of the delta rather than the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: dict[str, str],
        key: Sequence[str] = (),
        month: Column | None = None,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.types = types
        self.key = tuple(key)
        self.month = month

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return any(self.folder.versions())

    def ends_with(self, label: str) -> bool:
        """Return whether the latest delta has this label, e.g. to detect a batch replayed after a restart."""
        return any(
            get_version_label(version) == label for version in self._latest_change()
        )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._read(self._current_versions())

    def read_near(self, lookup_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Read a superset of the current rows that match ``lookup_df`` on ``join_keys``.

        The join keys must determine the month, as only the month partitions present in ``lookup_df`` are read.
        Key hashes are broadcast for as many months as fit the limit, which drops nearly all non-matching rows
        in those months before any shuffle. Months with the fewest lookup rows take priority; otherwise,
        a few backfilled bookings in a large batch would pull in the entire history.
        """
        counts_by_month = dict(lookup_df.groupBy(self.month).count().collect())
        months = sorted(
            counts_by_month, key=lambda month: (counts_by_month[month], month or 0)
        )
        num_broadcast_months = sum(
            total <= MAX_BROADCAST_HASHES
            for total in accumulate(map(counts_by_month.get, months))
        )
        broadcast_months = months[:num_broadcast_months]
        key_hash = xxhash64(*join_keys)

        def prefilter(stored_df: DataFrame) -> DataFrame:
            # Rows in non-broadcast months get the sentinel hash 0, which always matches.
            hashes_df = (
                self.spark.range(1)
                .union(
                    lookup_df.where(self.month.isin(broadcast_months)).select(key_hash)
                )
                .toDF("wanted")
            )
            join_condition = when(
                col("month").isin(broadcast_months), key_hash
            ).otherwise(0) == col("wanted")
            return stored_df.where(col("month").isin(months)).join(
                broadcast(hashes_df), join_condition, "left_semi"
            )

        return self._read(self._current_versions(), prefilter)

    def read_latest_change(self) -> DataFrame:
        """Read the rows written by the latest ``write_change``."""
        return self._scan(
            [self.folder.location(version) for version in self._latest_change()]
        ).select(*self.types)

    def replace(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        gathered: bool = False,
    ) -> None:
        """Write ``df`` as a full snapshot. ``validate`` receives the written rows and may raise to abort the commit.

        Set ``gathered`` to skip the shuffle when ``df`` is already partitioned by month.
        """
        with self.folder.new_version(FULL_SNAPSHOT_LABEL) as location:
            self._write(df, location, gathered)
            if validate is not None:
                validate(self._scan([location]))

    def write_change(self, df: DataFrame, label: str) -> None:
        """Append or upsert ``df`` atomically."""
        with self.folder.new_version(label) as location:
            self._write(df, location)
        self._compact()

    def _compact(self) -> None:
        """Compact accumulated deltas into one version, including older versions up to twice the size selected so far.

        Version sizes then double from newer to older. This keeps both the versions scanned per read and
        the rewrites per row logarithmic, and leaves a large base snapshot untouched.
        """
        versions = self._current_versions()
        if sum(map(_is_delta_version, versions)) < MAX_LOOSE_CHANGES:
            return
        to_compact, total_bytes = [], 0
        for version in versions:
            size_bytes = get_folder_size_bytes(
                self.spark, self.folder.location(version)
            )
            if size_bytes > 2 * total_bytes and not _is_delta_version(version):
                break
            to_compact.append(version)
            total_bytes += size_bytes
        label = (
            FULL_SNAPSHOT_LABEL
            if to_compact == versions
            else f"{_COMPACTED_LABEL_PREFIX}{get_version_number(versions[len(to_compact)])}"
        )
        with self.folder.new_version(label) as location:
            self._write(self._read(to_compact).hint("rebalance"), location)

    def _read(
        self,
        versions: list[str],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        df = prefilter(
            self._scan([self.folder.location(version) for version in versions])
        )
        if self.key and len(versions) > 1:
            value_struct = struct(
                *(name for name in self.types if name not in self.key)
            )
            df = (
                df.groupBy(*self.key)
                .agg(max_by(value_struct, "version").alias("row"))
                .select(*self.key, "row.*")
            )
        return df.select(*self.types)

    def _current_versions(self) -> list[str]:
        active_versions, max_version_number = [], math.inf
        for version in self.folder.versions():
            if get_version_number(version) <= max_version_number:
                active_versions.append(version)
                if get_version_label(version) == FULL_SNAPSHOT_LABEL:
                    break
                if not _is_delta_version(version):
                    max_version_number = int(
                        get_version_label(version).removeprefix(_COMPACTED_LABEL_PREFIX)
                    )
        return active_versions

    def _latest_change(self) -> list[str]:
        return list(islice(filter(_is_delta_version, self.folder.versions()), 1))

    def _scan(self, locations: list[str]) -> DataFrame:
        schema = to_ddl(self.types | {"version": "string", "month": "int"})
        if not locations:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*locations)
        )

    def _write(self, df: DataFrame, location: str, gathered: bool = False) -> None:
        input_columns = set(df.columns)
        df = df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            )
        )
        if self.month is None:
            df.write.parquet(location)
        else:
            df = df.withColumn("month", self.month)
            # Rebalance to produce well-sized files and split months that are too large for one task.
            (df if gathered else df.hint("rebalance", "month")).write.partitionBy(
                "month"
            ).parquet(location)


def _is_delta_version(version: str) -> bool:
    return get_version_label(version) != FULL_SNAPSHOT_LABEL and not get_version_label(
        version
    ).startswith(_COMPACTED_LABEL_PREFIX)


def ledger_table(
    spark: SparkSession, path: str, upserts: bool = False
) -> VersionedTable:
    """Return the ledger table, partitioned by booking month so that a merge reads only the affected months.

    With ``upserts``, a downloaded booking can be replaced by another record with the same key. Imported
    rows have their own ``booking_id`` and are never replaced.
    """
    key = (*ACCOUNT_BOOKING_KEY, "booking_id") if upserts else ()
    return VersionedTable(spark, path, LEDGER_TYPES, key, booking_month())


def write_ledger(
    bookings: DataFrame, path: str, validate: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Write ``bookings`` as a new ledger snapshot and read it back."""
    table = ledger_table(bookings.sparkSession, path)
    table.replace(bookings, validate)
    return table.read()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table version and read it back."""
    with VersionedFolder(df.sparkSession, path).new_version() as location:
        return materialize(df, location)


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written to ``path`` by ``write_table``."""
    return spark.read.parquet(VersionedFolder(spark, path).latest())

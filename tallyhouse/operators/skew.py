"""Aggregation, join and window helpers that preserve parallelism under data skew."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.filesystem import get_folder_size_bytes
from tallyhouse.functions.bookings import null_to_zero
from tallyhouse.scratch import materialized, new_scratch_path, materialize

HOT_GROUP_ROWS = 250_000
MAX_BROADCAST_BYTES = 4 * 2**20
MAX_FETCHED_BYTES = 128 * 2**20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured shuffle partition count. Passing it to ``repartition`` prevents AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_by_wide_key(df: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by a wide composite key for aggregations over strings. Adds a ``key_hash`` column.

    Spark uses sort-based aggregation for these, and a leading hash resolves nearly every comparison.
    """
    return df.groupBy(xxhash64(*key).alias("key_hash"), *key)


def keep_first_per_group(
    df: DataFrame, group_key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row of each group by ``order`` (nulls first), plus any per-group ``aggregates``.

    Uses an aggregation instead of a window, so each task shuffles at most one row per group.
    """
    other_columns = [name for name in df.columns if name not in (*group_key, *order)]
    if not order and not other_columns and not aggregates:
        return df.distinct()
    first_row = F.min(struct(*order, *other_columns)).alias("first_row")
    aggregated = group_by_wide_key(df, group_key).agg(
        first_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated.select(*group_key, "first_row.*", *aggregates).select(
        *df.columns, *aggregates
    )


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary with one row per join key, using null-safe equality.

    AQE splits a skewed key only if both sides come directly from a shuffle. A plain join would reuse
    the summary's aggregation shuffle, whereas null-safe join keys force a new one.
    """
    key_aliases = {name: f"summary_{name}" for name in on}
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize a join input and add a broadcast hint if its size on disk is at most ``MAX_BROADCAST_BYTES``."""
    path = new_scratch_path(df.sparkSession, "join-side", scratch_dir)
    materialized_df = materialize(df, path)
    return (
        broadcast(materialized_df)
        if get_folder_size_bytes(df.sparkSession, path) <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` to the driver, or return None if it exceeds ``MAX_FETCHED_BYTES``.

    Intended for small inputs such as settings or a model vocabulary.
    """
    (size_bytes,) = df.agg(
        null_to_zero(F.sum(octet_length(to_json(struct("*")))))
    ).first()
    return df.toArrow() if size_bytes <= MAX_FETCHED_BYTES else None


def collect_or_raise(df: DataFrame, description: str) -> list[dict]:
    """Collect required rows with ``collect_if_small``, raising ``ValueError`` if they exceed the size limit."""
    arrow_table = collect_if_small(df)
    if arrow_table is None:
        raise ValueError(f"The {description} take more than {MAX_FETCHED_BYTES} bytes.")
    return arrow_table.to_pylist()


def split_skewed_groups(
    df: DataFrame, group_key: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows from groups of at most ``max_rows`` and rows from larger groups (None if there are none)."""
    group_hash = xxhash64(*group_key)
    group_sizes = df.groupBy(group_hash.alias("hot_group")).count()
    skewed_groups = group_sizes.where(col("count") > max_rows).select("hot_group")
    if skewed_groups.isEmpty():
        return df, None
    skewed_groups = broadcast_if_small(skewed_groups)
    join_condition = group_hash == col("hot_group")
    return df.join(skewed_groups, join_condition, "left_anti"), df.join(
        skewed_groups, join_condition, "left_semi"
    )


def with_running_sums(
    df: DataFrame,
    group_key: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a running total, including the current row, for each named non-null expression in ``sums``.

    ``order`` must be unique within a group. Skewed groups are range-partitioned by ``order``; the
    partitions are summed in parallel and then offset by the totals of the preceding partitions.
    """

    def add_window_sums(input_df: DataFrame, window_key: Sequence[str]) -> DataFrame:
        running_window = (
            Window.partitionBy("key_hash", *window_key)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_sums = {
            name: F.sum(value).over(running_window) for name, value in sums.items()
        }
        return (
            input_df.withColumn("key_hash", xxhash64(*window_key))
            .withColumns(running_sums)
            .drop("key_hash")
        )

    unskewed_rows, skewed_rows = split_skewed_groups(df, group_key, HOT_GROUP_ROWS)
    unskewed_result = add_window_sums(unskewed_rows, group_key)
    if skewed_rows is None:
        return unskewed_result

    # Range boundaries are sampled, so materialize to give both consumers below the same partition IDs.
    range_key = (*group_key, "stretch")
    range_partitioned = skewed_rows.repartitionByRange(*group_key, *order)
    with_partition_id = materialized(
        range_partitioned.withColumn("stretch", spark_partition_id())
    )

    preceding_window = (
        Window.partitionBy(*group_key)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *(null_to_zero(F.sum(name).over(preceding_window)).alias(name) for name in sums)
    )
    range_totals = with_partition_id.groupBy(*range_key).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    offsets = broadcast_if_small(
        range_totals.select(*range_key, preceding_totals.alias("before"))
    )

    adjusted_sums = {
        name: (col(name) + col("before")[name]).cast(
            unskewed_result.schema[name].dataType
        )
        for name in sums
    }
    skewed_result = join_summary(
        add_window_sums(with_partition_id, range_key), offsets, range_key
    ).withColumns(adjusted_sums)
    return unskewed_result.unionByName(skewed_result.drop("stretch", "before"))


def with_row_number(
    df: DataFrame, group_key: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to skewed groups."""
    return with_running_sums(df, group_key, order, {name: lit(1)})

"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.filesystem import resolve_hadoop_path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(
    spark: SparkSession, prefix: str, within: str | None = None
) -> str:
    """Name a new folder below ``within``, by default below ``spark.checkpoint.dir``."""
    return f"{(within or _get_checkpoint_dir(spark)).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory on shared storage, and delete it on exit."""
    work_dir = new_scratch_path(spark, "work")
    try:
        yield work_dir
    finally:
        file_system, path = resolve_hadoop_path(spark, work_dir)
        file_system.delete(path, True)


def materialize(rows: DataFrame, output_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory, partitioned on the ``by`` columns, and read them back."""
    rows.write.parquet(output_dir, partitionBy=list(by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def materialized(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory or a workspace to truncate their lineage.

    This also gives the optimizer accurate size statistics. ``DataFrame.checkpoint`` keeps the size
    estimate, which joins in a loop multiply on every iteration until query planning stalls.
    """
    return materialize(rows, new_scratch_path(rows.sparkSession, "step", within))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary workspace that is deleted on exit."""
    with workspace(rows.sparkSession) as work_dir:
        yield materialized(rows, work_dir)

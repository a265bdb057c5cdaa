"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batch slices."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyhouse.filesystem import create_file
from tallyhouse.scratch import new_scratch_path

SLICE_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def _ship_library(context: SparkContext) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    create_file(spark, path, buffer.getvalue())
    context.addPyFile(path)


def _prepare(spark: SparkSession) -> None:
    """Ship the package and cap the Arrow batch size if unset. Default batches of documents take tens of MB each."""
    _ship_library(spark.sparkContext)
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, str(SLICE_BYTES))
    )


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Allocators in reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _split_into_slices(texts: pa.Array) -> list[slice]:
    """Return slices of about ``SLICE_BYTES`` each. Texts are never split, so a long one may exceed that size."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields dicts of columns and batches with ``text`` are sliced by size."""
    _prepare(df.sparkSession)

    def split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        return (
            [batch[part] for part in _split_into_slices(batch["text"])]
            if "text" in batch.schema.names
            else [batch]
        )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        for columns in func(
            part for batch in batches if len(batch) for part in split_batch(batch)
        ):
            yield from pa.table(columns, schema).to_batches()
        _release_unused_memory()

    return df.mapInArrow(apply, from_arrow_schema(schema))


def map_texts(
    text: Column | str, func: Callable[[list[str]], object], result_type: pa.DataType
) -> Column:
    """Compute one value per text by applying ``func`` to each slice. Nulls are treated as empty strings."""
    _prepare(SparkSession.active())

    @arrow_udf(from_arrow_type(result_type))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_unused_memory()
        for texts in batches:
            for part in _split_into_slices(texts):
                yield pa.array(func(texts[part].fill_null("").to_pylist()), result_type)
        _release_unused_memory()

    return apply(text)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) runs into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)

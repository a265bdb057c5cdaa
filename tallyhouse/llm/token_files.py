"""Read and write a corpus as compressed token ids, in ascending ``doc_id`` order.

The ids are split into blocks for ``range_coder``. Blocks are grouped into frames of whole documents, and
each frame is stored as one Parquet row, so that Spark can commit and split the files on any
file system:

==============  ================================================================
``shard``       Index of the file's range partition
``start``       Token offset of the frame within the shard
``n_ids``       Number of token ids in the frame
``doc_ids``     Ids of the frame's documents, in order
``lengths``     Token count of each document
``blocks``      Range-coded, checksummed blocks
==============  ================================================================
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import map_batches, lengths_to_offsets
from tallyhouse.llm.range_coder import MAX_BLOCK_IDS, decode_blocks, encode_blocks
from tallyhouse.llm.tokenization import ids_as_binary, broadcast_tokenizer

_FRAMES_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Maximum blocks per vectorized coder call. This caps a task's memory at about 350 MB.
_LANES = 3600
# Target ids per read task: enough to fill most lanes, with headroom for uneven file sizes.
_IDS_PER_TASK = _LANES * MAX_BLOCK_IDS * 3 // 4
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


class _Frame(NamedTuple):
    doc_ids: list[int | None]
    ids: np.ndarray
    lengths: np.ndarray

    def blocks(self) -> list[np.ndarray]:
        return np.split(self.ids, range(MAX_BLOCK_IDS, len(self.ids), MAX_BLOCK_IDS))


def _code_frames_in_batches[T](
    frames: Iterable[T], get_blocks: Callable, codec_fn: Callable
) -> Iterator[tuple[T, list]]:
    """Yield each frame with its encoded or decoded blocks. Frames are buffered until their blocks fill the lanes."""

    def flush(pending: list[tuple[T, list]]) -> Iterator[tuple[T, list]]:
        block_batches = batched(
            (block for _, blocks in pending for block in blocks), _LANES
        )
        results = (block for batch in block_batches for block in codec_fn(batch))
        return (
            (frame, list(islice(results, len(blocks)))) for frame, blocks in pending
        )

    pending, n_blocks = [], 0
    for frame in frames:
        blocks = get_blocks(frame)
        if n_blocks + len(blocks) > _LANES:
            yield from flush(pending)
            pending, n_blocks = [], 0
        pending.append((frame, blocks))
        n_blocks += len(blocks)
    yield from flush(pending)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to the new directory ``path``.

    A null or empty text yields only ``end_id``. Rows are not deduplicated. Null ``doc_id`` values sort
    last, and ties are broken by a hash of the text. Other columns are ignored. Texts are shuffled once,
    producing one file per range partition.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder, start = tokenizer.value.encoder, 0
        vocabulary_size = max(encoder.vocabulary_size, end_id + 1)
        frames = (
            _Frame(batch["doc_id"].to_pylist(), *encoder.encode(batch["text"], end_id))
            for batch in batches
        )
        for frame, blocks in _code_frames_in_batches(
            frames, _Frame.blocks, lambda ids: encode_blocks(ids, vocabulary_size)
        ):
            row = (start, len(frame.ids), frame.doc_ids, frame.lengths, blocks)
            yield {name: [value] for name, value in zip(_FRAMES_SCHEMA.names, row)}
            start += len(frame.ids)

    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    frames = map_batches(sorted_docs, encode, _FRAMES_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    frames.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for every stored document.

    ``ids`` holds little-endian unsigned 32-bit integers. Only the per-shard counts are shuffled.
    A corrupt block fails the read.
    """
    frames = spark.read.schema(
        from_arrow_schema(_FRAMES_SCHEMA).add("shard", "integer")
    ).parquet(path)
    shard_sizes = dict(sorted(frames.groupBy("shard").agg(F.sum("n_ids")).collect()))
    shard_offsets = dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for frame, blocks in _code_frames_in_batches(
            rows, lambda frame: frame["blocks"], decode_blocks
        ):
            yield {
                "doc_id": frame["doc_ids"],
                "start": shard_offsets[frame["shard"]]
                + frame["start"]
                + lengths_to_offsets(frame["lengths"])[:-1],
                "n_tokens": frame["lengths"],
                "ids": ids_as_binary(np.concatenate(blocks), frame["lengths"]),
            }

    # Much of a decode step's cost is independent of the lane count, so coalesce small files into fewer tasks.
    n_tasks = max(
        sum(shard_sizes.values()) // _IDS_PER_TASK + 1,
        spark.sparkContext.defaultParallelism,
    )
    return map_batches(frames.coalesce(n_tasks), decode, _DOCUMENTS_SCHEMA)

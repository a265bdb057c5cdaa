"""Extract the main article text from web pages.

A conditional random field labels each leaf block as before the article, part of it, between its
parts or after it. Because the whole sequence is decoded jointly, a one-word paragraph inside the
article is retained, while a long comment after the article is dropped.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tallyhouse.llm.batches import map_batches, map_texts
from tallyhouse.llm.corpus import sample_by_hash
from tallyhouse.llm.crf import ChainCrf, fit_chain_crf
from tallyhouse.llm.html_blocks import Block, parse_blocks

_LABELS = _BEFORE, _MAIN, _BETWEEN, _AFTER = range(4)
_CHAIN_BLOCKS = 100
_CHAINS = pa.schema(
    {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.int32())}
)


def _block_labels(blocks: list[Block], main_text: str) -> list[int]:
    main_lines = set(main_text.split("\n"))
    main_indices = {i for i, block in enumerate(blocks) if block.text in main_lines}
    first = min(main_indices, default=len(blocks))
    last = max(main_indices, default=len(blocks))
    return [
        (
            _MAIN
            if i in main_indices
            else _BEFORE if i < first else _AFTER if i > last else _BETWEEN
        )
        for i in range(len(blocks))
    ]


def _build_labelled_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        chains = {"features": [], "labels": []}
        for page in batch.to_pylist():
            blocks = parse_blocks(page["html"])
            labels = _block_labels(blocks, page["main_text"])
            for start in range(0, len(blocks), _CHAIN_BLOCKS):
                chains["features"].append(
                    [
                        sorted(block.features)
                        for block in blocks[start : start + _CHAIN_BLOCKS]
                    ]
                )
                chains["labels"].append(labels[start : start + _CHAIN_BLOCKS])
        yield chains


def train_main_text_model(
    labelled_pages: DataFrame, max_chains: int = 2000
) -> ChainCrf:
    """Train a CRF on ``html`` and its ``main_text`` (one block per line), skipping rows where either is null.

    Collects at most ``max_chains`` sequences of up to 100 blocks to the driver. Raises ``ValueError`` if there are none.
    """
    chains = map_batches(
        labelled_pages.select("html", "main_text").dropna(),
        _build_labelled_chains,
        _CHAINS,
    )
    sample = sample_by_hash(chains, "features", max_chains).collect()
    if not sample:
        raise ValueError("No labelled page shows any text.")
    return fit_chain_crf(
        [row.features for row in sample], [row.labels for row in sample], len(_LABELS)
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add ``text`` (the article's blocks in document order, one per line) and its length, ``n_chars``.

    The entire ``html`` is parsed, even if malformed. Null, empty and article-free pages yield an empty string.
    Rows are processed independently, without a shuffle. Other columns pass through, unless an added
    column overwrites them.
    """

    def extract_article(html: str) -> str:
        blocks = parse_blocks(html)
        labels = model.decode([block.features for block in blocks])
        return "\n".join(
            block.text for block, label in zip(blocks, labels) if label == _MAIN
        )

    extracted = pages.withColumn(
        "text",
        map_texts("html", lambda batch: list(map(extract_article, batch)), pa.string()),
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but
the last return only the columns of ``documents``. Empty input produces empty output. Null or empty
text passes every filter and is packed as a single end-of-sequence token.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.line_chunks import remove_repeated_chunks
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.queries import (
    SEQUENCE_TOKENS,
    train_corpus_toxicity_model,
    build_training_pieces,
)
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.scratch import materialized

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Keep all if there are no labels."""
    return drop_toxic(docs.select(*_COLUMNS), train_corpus_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars``, and drop documents that become blank."""
    is_unchanged = col("removed_lines") == 0
    deduped_df = remove_repeated_chunks(docs.select(*_COLUMNS)).where(
        is_unchanged | col("text").rlike(r"\S")
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return deduped_df.withColumn("n_chars", n_chars).select(*_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs.select(*_COLUMNS), width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(
        docs.select(*_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a training sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs

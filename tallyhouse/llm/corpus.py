"""Corpus table schemas, plus column expressions and sampling helpers shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.operators.skew import keep_first_per_group

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(name: str) -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), func)[0]


def row_key(docs: DataFrame) -> Column:
    """Build a document key that tolerates null or duplicate ids. Keys sort by ``doc_id``, nulls last."""
    return struct(
        docs["doc_id"].isNull().alias("no_id"),
        docs["doc_id"].alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each document into a ``doc`` struct and left join ``results`` on ``key``."""
    return docs.select(struct("*").alias("doc"), row_key(docs).alias("key")).join(
        results, "key", "left"
    )


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key``, so the result is independent of partitioning."""
    return df.orderBy(xxhash64(key), key).limit(max_rows)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` (0 or 1) for at most ``max_rows`` labelled documents.

    Null ids and labels are skipped, and conflicting labels resolve to 1. Rows are deduplicated by id
    and by text, so that a large group of duplicates cannot dominate training.
    """
    valid_labels = labels.where(isnotnull("doc_id") & col(label_col).isin(0, 1))
    sampled = sample_by_hash(
        valid_labels.groupBy("doc_id").agg(F.max(label_col).alias("label")),
        "doc_id",
        max_rows,
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return (
        keep_first_per_group(texts, ["doc_id"], ["text"])
        .groupBy("text")
        .agg(F.max("label").cast("int").alias("label"))
    )

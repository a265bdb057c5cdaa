"""Queries that run each training-data operator with production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.host_reputation import (
    fit_host_reputation,
    classify_urls,
    derive_page_labels,
)
from tallyhouse.llm.html_examples import generate_training_pages
from tallyhouse.llm.jaccard_join import jaccard_components
from tallyhouse.llm.line_chunks import remove_repeated_chunks
from tallyhouse.llm.main_text import extract_main_text, train_main_text_model
from tallyhouse.llm.packing import pack_pieces, tokenize_into_pieces
from tallyhouse.llm.pii import find_personal_data, train_pii_detector
from tallyhouse.llm.pii_examples import generate_training_examples
from tallyhouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenization import get_tokenizer_path
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tallyhouse.scratch import new_scratch_path

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
SEQUENCE_TOKENS = 2048


def _is_held_out() -> Column:
    """Return a predicate selecting the roughly 20% of documents whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_corpus_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding held-out labels."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity_model(docs, labels.where(~_is_held_out()))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into pieces that fit a training sequence and add ``ids_crc32``, a checksum of their ids."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base (always redacted) spans."""
    detector = train_pii_detector(generate_training_examples(spark))
    annotated = find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), detector
    )
    base_spans = F.filter("pii", lambda span: span.is_base)

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = map(count_base_spans, ("email", "ip", "card", "phone"))
    digest = sha2(format_spans(base_spans), 256)
    return annotated.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(annotated.pii).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted class and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_corpus_toxicity_model(docs, data_dir))
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation learned from document labels."""
    pages, docs, labels = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    return classify_urls(
        pages, fit_host_reputation(derive_page_labels(pages, docs, labels)), URL_RULES
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token ids, then read back each one's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        docs, output_dir, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose 3-word shingles have Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned quality rules."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return apply_quality_rules(docs, learn_quality_rules(docs, labels))


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_pieces(
        build_training_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    model = train_main_text_model(generate_training_pages(spark))
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"), model)
    return pages.select("page_id", "url", "text", "n_chars")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence of each."""
    docs = remove_repeated_chunks(read_corpus_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", "removed_chunks", "removed_lines")

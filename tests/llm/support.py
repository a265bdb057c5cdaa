"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

from tallyhouse.llm.pii_examples import generate_pseudoword

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key doc row count hash size words lines label host path name rule score pii removed ids length "
    "set_id group leader is_leader position seed item rank bucket serial"
).split()


def words(seed, count):
    rng = random.Random(seed)
    return [generate_pseudoword(rng) + generate_pseudoword(rng) for _ in range(count)]


def prose(seed, word_count):
    return " ".join(words(seed, word_count))


def make_df(spark, rows, **column_types):
    """Build a DataFrame with the given columns, plus extra columns to expose name collisions in operators."""
    table = pa.table(
        [[row[i] for row in rows] for i in range(len(column_types))],
        pa.schema(column_types),
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("x") for name in COLLIDING_COLUMNS if name not in column_types}
    )


def make_documents_df(spark, rows):
    return make_df(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def labels(spark, rows):
    return make_df(
        spark, list(rows), doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (None, "no id here"),
    (None, None),
    (9004, "the same row\ntwice over"),
    (9004, "the same row\ntwice over"),
    (9005, "one id"),
    (9005, "with two texts"),
    (-7, "İ ß 𐐨 \x00 日本語 é\u0301\u200b\xa0<|endoftext|> \u2028 end"),
    (9006, "x" * 20_000),
    (9007, prose("long", 30_000)),
]

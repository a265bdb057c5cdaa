"""Test the pipeline on a corpus with one injected case per stage. The texts and the toxic term are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.scratch import materialized
from tests.llm.support import EDGE_CASE_ROWS, prose, words
from tests.support import to_multiset


def write_corpus(folder, rows, toxicity_labels, benchmark_items):
    def write_parquet(file_name, records, **column_types):
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in records], pa.schema(column_types)
        )
        pq.write_table(table, folder / file_name)

    long_type, string_type = pa.int64(), pa.string()
    document_rows = [(*row, None, "web", len(row[1] or "")) for row in rows]
    write_parquet(
        "documents.parquet",
        document_rows,
        doc_id=long_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=long_type,
    )
    write_parquet(
        "labels.parquet",
        toxicity_labels.items(),
        doc_id=long_type,
        toxic=pa.int32(),
        quality=pa.int32(),
    )
    write_parquet(
        "benchmark.parquet",
        enumerate(benchmark_items),
        item_id=long_type,
        text=string_type,
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    benchmark_item = prose("item", 30)
    lines = "\n".join(words("lines", 40))
    rows = [
        (doc_id, prose(doc_id, 80) + " wxyzzy" * (doc_id < 20)) for doc_id in range(100)
    ]
    rows += [
        *enumerate(
            (
                lines,
                lines,
                f"own line\n{lines}",
                prose(50, 79),
                f"Quiz: {benchmark_item}",
            ),
            100,
        ),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_corpus(
        tmp_path,
        rows,
        {doc_id: int(doc_id < 20) for doc_id in range(5, 90)},
        [benchmark_item],
    )
    expected_removed_ids = {
        "toxicity": range(20),
        "line_dedup": [101],
        "near_duplicates": [103, 9004],
        "decontamination": [104],
    }

    docs_df = read_corpus_table(spark, data_dir, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(expected_removed_ids)
    for name, stage in filter_stages:
        filtered_df = materialized(
            stage(
                spark,
                docs_df.selectExpr("*", "1 AS key", "1 AS removed_lines"),
                data_dir,
            )
        )
        assert filtered_df.dtypes == docs_df.dtypes
        removed_df = docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
        assert sorted(doc_id for (doc_id,) in removed_df.collect()) == list(
            expected_removed_ids[name]
        )
        docs_df = filtered_df

    deduplicated_doc = docs_df.where("doc_id = 102").first()
    assert (
        deduplicated_doc.text.startswith("own line")
        and deduplicated_doc.n_chars == len(deduplicated_doc.text) < len(lines) / 2
    )
    packed_rows = pack_stage(spark, docs_df, data_dir).collect()
    assert to_multiset(
        [row.doc_id] for row in packed_rows if row.piece == 0
    ) == to_multiset(docs_df.select("doc_id").collect())
    assert all(
        row.offset + row.length <= 2048 and len(row.ids) == 4 * row.length
        for row in packed_rows
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, [])).collect() == []
    )

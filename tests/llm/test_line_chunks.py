"""Tests for content-defined line chunking and chunk deduplication, checked against a pure-Python reference."""

import random
from itertools import product

from tallyhouse.llm.line_chunks import extract_line_chunks, remove_repeated_chunks
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose, words
from tests.support import to_multiset


def test_chunk_boundaries_are_stable_across_passage_offsets(spark):
    passage = words("passage", 300)
    docs = make_documents_df(
        spark,
        [
            (i, "\n".join(words(i, i) + passage + words(99 + i, 3)))
            for i in range(1, 12)
        ],
    )
    first_row, *later_rows = remove_repeated_chunks(docs).sort("doc_id").collect()
    assert first_row.removed_lines == 0
    for row in later_rows:
        assert 285 <= row.removed_lines <= 300 and 70 < row.removed_chunks < 130
        non_passage_lines = [
            line for line in row.text.split("\n") if line not in passage
        ]
        context_lines = words(row.doc_id, row.doc_id) + words(99 + row.doc_id, 3)
        assert non_passage_lines == [
            line for line in context_lines if line not in passage
        ]


def test_removes_all_but_first_occurrence_of_each_chunk(spark, written_plans):
    rng = random.Random(2)
    texts = [
        "\n".join(rng.choices(["a", "A", "b", "b\r", "", "ü"], k=rng.randrange(30)))
        for _ in range(150)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    seen = set()
    lines = [text.split("\n") for text in texts]
    chunks = extract_line_chunks(docs).select(
        "key.doc_id", "first_line", "n_lines", "content"
    )
    for doc_id, start, n_lines, content in sorted(chunks.collect()):
        assert n_lines >= 2 and lines[doc_id][start : start + n_lines] == content.split(
            "\n"
        )
        if content in seen:
            lines[doc_id][start : start + n_lines] = [None] * n_lines
        seen.add(content)
    deduplicated_texts = [
        "\n".join(line for line in doc_lines if line is not None) for doc_lines in lines
    ]
    expected = [
        (i, deduplicated_texts[i], doc_lines.count(None))
        for i, doc_lines in enumerate(lines)
    ]
    result = remove_repeated_chunks(docs.repartition(3)).select(
        "doc_id", "text", "removed_lines"
    )
    assert to_multiset(result.collect()) == to_multiset(expected)
    assert sum(row[2] for row in expected) > 500


def test_preserves_edge_cases_and_single_lines_and_empties_duplicates(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    unchanged = [
        *EDGE_CASE_ROWS,
        (1, "one line"),
        (2, "one line"),
        (3, "\n\n\n"),
        (4, "\n\n\n"),
        (5, long_text),
    ]
    docs = make_documents_df(
        spark, [*unchanged, (6, long_text), (None, "the same row\ntwice over")]
    )
    result = remove_repeated_chunks(docs)
    assert result.columns == [*docs.columns, "removed_chunks", "removed_lines"]
    assert to_multiset(result.select("doc_id", "text").collect()) == to_multiset(
        [*unchanged, (6, ""), (None, "")]
    )
    assert remove_repeated_chunks(make_documents_df(spark, [])).collect() == []


def test_duplicate_rows_do_not_inflate_removal_counts(spark):
    text = "first line\nsecond line"
    docs = make_documents_df(spark, [(1, text), *[(2, text)] * 3])
    result = remove_repeated_chunks(docs).select(
        "doc_id", "text", "removed_chunks", "removed_lines"
    )
    assert to_multiset(result.collect()) == to_multiset(
        [(1, text, 0, 0), *[(2, "", 1, 2)] * 3]
    )


def test_removes_duplicate_single_line_passages_over_fifty_words(spark):
    passage = prose("passage", 51)
    too_short = f" {prose('short', 50)} "
    original = f"title\n{passage}\n{too_short}"
    cases = [
        (1, original, original, 0, 0),
        (
            2,
            f"before\n{passage}\nbetween\n{passage}\nafter",
            "before\nbetween\nafter",
            2,
            2,
        ),
        (3, f"above\n{too_short}\nbelow", f"above\n{too_short}\nbelow", 0, 0),
        (4, passage.upper(), passage.upper(), 0, 0),
        (5, passage, "", 1, 1),
        (6, original, "", 1, 3),
    ]
    result = remove_repeated_chunks(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    actual = result.select(
        "doc_id", "text", "removed_chunks", "removed_lines"
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )


def test_removes_entire_duplicate_multiline_passage_regardless_of_context(spark):
    shapes = [[50 // n_lines + 1] * n_lines for n_lines in range(2, 9)]
    shapes += [
        [60, 3, 2],
        [2, 3, 60],
        [4, 45, 9, 1, 1],
        [30, 0, 30],
        [60, 0, 0, 60],
        [1] * 51,
    ]
    rows, expected = [], []
    for i, shape in enumerate(shapes):
        passage = "\n".join(
            prose(f"{i} {line_no}", n_words) for line_no, n_words in enumerate(shape)
        )
        for doc_id in range(4 * i, 4 * i + 4):
            rows.append((doc_id, f"before {doc_id}\n{passage}\nafter {doc_id}"))
            expected.append(
                (doc_id, f"before {doc_id}\nafter {doc_id}", len(shape))
                if doc_id % 4
                else (*rows[-1], 0)
            )
    result = remove_repeated_chunks(make_documents_df(spark, rows)).select(
        "doc_id", "text", "removed_lines"
    )
    assert to_multiset(result.collect()) == to_multiset(expected)


def test_keeps_first_occurrence_of_self_overlapping_passage(spark):
    line = prose("refrain", 10)
    result = remove_repeated_chunks(
        make_documents_df(spark, [(1, "\n".join([line] * 20))])
    ).first()
    assert (result.text, result.removed_chunks, result.removed_lines) == (
        "\n".join([line] * 6),
        1,
        14,
    )


def test_empties_duplicate_document_with_blank_lines_between_paragraphs(spark):
    rows, expected = [], []
    for i, (n_words, sep, padding) in enumerate(
        product((2, 4, 20), ("\n\n", "\n \t\n\n", "\r\n\r\n"), ("", "\n\n"))
    ):
        text = (
            padding
            + sep.join(prose(f"{i} {paragraph}", n_words) for paragraph in range(10))
            + padding
        )
        rows += [(2 * i, text), (2 * i + 1, text)]
        expected += [(2 * i, text, 0), (2 * i + 1, "", text.count("\n") + 1)]
    result = remove_repeated_chunks(make_documents_df(spark, rows)).select(
        "doc_id", "text", "removed_lines"
    )
    assert to_multiset(result.collect()) == to_multiset(expected)

"""Tests for HTML block parsing, the CRF and main text extraction. All pages, including malformed ones, are synthetic."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.crf import ChainCrf, expected_counts
from tallyhouse.llm.html_blocks import parse_blocks
from tallyhouse.llm.html_examples import generate_training_pages
from tallyhouse.llm.main_text import extract_main_text, train_main_text_model
from tests.llm.support import make_df, prose
from tests.support import get_physical_plan

ONE, TWO, OTHER = (prose(i, 40) + "." for i in range(3))
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><h2>More</h2><ul><li>First point</li></ul><p>{TWO}</p>"
LINKS = '<a href="/">Home</a> <a href="/">News</a>'
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>"
    f'<section id="comments"><article><p>{OTHER}</p></article></section></main><footer>{OTHER}</footer>',
    f'<div class="cookie-banner">{OTHER}</div><div class="wrap has-sidebar"><div id="mainContent">{ARTICLE}</div>'
    f'<div class="sidebar"><p>{OTHER}</p></div></div><form><p>Your address</p><input></form>',
    "<article>"
    + ARTICLE.replace("<h2>", f"<aside>{OTHER}</aside><div class=ad>Buy now</div><h2>")
    + "<footer>By us",
    f"<div>{LINKS}</div><div><div>{ARTICLE}</div></div><div>&copy; Site {LINKS}</div>",
    f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>&copy; Site</table>",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_main_text_model(generate_training_pages(spark))


def run_extraction(spark, model, pages):
    pages_df = make_df(
        spark, [(html, "old") for html in pages], html=pa.string(), text=pa.string()
    )
    result = extract_main_text(pages_df, model)
    assert "Exchange" not in get_physical_plan(result)
    return [tuple(row) for row in result.select("text", "n_chars").collect()]


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a<b>b</b> \n c&amp;&#233;&nbsp;d<br>e<p>f", ["ab c&é d e", "f"]),
        (
            '<script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><title>t</title>z',
            ["z"],
        ),
        ("<div>a<div>b</div>c</span></div></div>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            '<p hidden>a<p style="display: none">b</p><b><p>c</b>d</p>1 < 2',
            ["cd", "1 < 2"],
        ),
        ("<![if x]>a<![weird[b]]> &#" + "9" * 5_000 + ";", ["a \ufffd"]),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, ["deep"]),
    ],
    ids=["inline", "unshown", "nested", "hidden", "broken", "deep"],
)
def test_parses_visible_text_blocks_in_document_order(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>/!&#[-?"= x',
                "<p>",
                "</p>",
                "<li>",
                "<a>",
                "</a>",
                "<td",
                "<svg>",
                "<h1>",
            ]
        )
    )
)
def test_malformed_html_yields_nonempty_whitespace_normalized_blocks(parts):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in parse_blocks("".join(parts))
    )


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(3)
    crf = ChainCrf(
        dict(zip("abcde", range(5))), rng.normal(size=(5, 3)), rng.normal(size=(4, 3))
    )
    paths = list(product(range(3), repeat=5))
    transition_scores = [
        sum(crf.transitions[transition] for transition in pairwise((3, *path)))
        for path in paths
    ]
    weights = np.exp([crf.emissions[range(5), path].sum() for path in paths]) * np.exp(
        transition_scores
    )
    assert (
        tuple(crf.decode([[feature, "unknown"] for feature in "abcde"]))
        == paths[weights.argmax()]
    )
    marginals, counts = expected_counts(
        crf.emissions[:, None], np.ones((5, 1), bool), crf.transitions
    )
    assert marginals[:, 0] == pytest.approx(
        np.average(np.eye(3)[np.array(paths)], axis=0, weights=weights)
    )
    transition_counts = [list(pairwise(path)).count((1, 2)) for path in paths]
    assert counts[1, 2] == pytest.approx(np.average(transition_counts, weights=weights))


def test_extracts_exact_text_from_most_held_out_pages(spark, model):
    result = extract_main_text(generate_training_pages(spark, 300, seed=1), model)
    assert result.where("text = main_text").count() > 270


def test_extracts_article_from_handwritten_layouts(spark, model):
    article = f"Title\n{ONE}\nYes.\nMore\nFirst point\n{TWO}"
    assert run_extraction(spark, model, LAYOUTS) == [(article, len(article))] * len(
        LAYOUTS
    )


def test_edge_case_pages_yield_empty_text_and_long_pages_are_not_truncated(
    spark, model
):
    long_text = "\n".join([ONE] * 5_000)
    pages = [
        None,
        "",
        "",
        "<html><body>",
        f"<nav>{LINKS}</nav>",
        "<article>" + f"<p>{ONE}" * 5_000,
    ]
    assert run_extraction(spark, model, pages) == [("", 0)] * 5 + [
        (long_text, len(long_text))
    ]
    assert run_extraction(spark, model, []) == []

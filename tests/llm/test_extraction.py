"""Main text extraction tests. All pages are synthetic, and some are intentionally malformed."""

import random
from itertools import product

import numpy as np
import pytest

from tests.builders import column, make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import prose, with_conflicting_columns
from trailmark.llm.crf import fit_crf, compute_pairwise_marginals, viterbi
from trailmark.llm.extraction import extract_main_text, fit_extractor, label_by_markup
from trailmark.llm.markup import parse_page
from trailmark.schemas import LONG, STRING, build_struct

PAGE_SCHEMA = build_struct(page_id=LONG, html=STRING, main_text=STRING)


def page(rng: random.Random, num_paragraphs: int = 4) -> tuple[str, str]:
    """Return ``(html, main_text)`` for a random page that uses either semantic tags or plain divs."""
    blocks = [
        prose(rng, 4),
        *(prose(rng, rng.choice([3, 40, 60])) for _ in range(num_paragraphs)),
    ]
    nav_tag, article_tag, footer_tag = rng.choice(
        [("nav", "article", "footer"), ("div", "div", "div")]
    )
    links = "".join(f'<li><a href="/">{prose(rng, 1)}</a>' for _ in range(4))
    comments = "".join(
        f'<div><a href="/">reader</a><p>{prose(rng, 15)}</div>'
        for _ in range(rng.randrange(3))
    )
    body = f"<h1>{blocks[0]}</h1><p>{blocks[1]}<div class=ad>{prose(rng, 9)}</div><p>{'<p>'.join(blocks[2:])}"
    html = f"<{nav_tag}><ul>{links}</ul></{nav_tag}><{article_tag}>{body}</{article_tag}><div>{comments}</div><{footer_tag}>&copy; site"
    return f"<body>{html}", "\n\n".join(blocks)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>bo</b>ld\n\tone<br>two&nbsp;&amp;lt; &#x1F600;<p>next",
            ["a bold one two &lt; 😀", "next"],
        ),
        (
            '<script>x="</p>"</SCRIPT>a<!-- <p>no --><style>p{}</style>b<title>t</title>',
            ["ab"],
        ),
        (
            "<div title='a>b'>1 < 2</span></p>3</div>tail<hr>end",
            ["1 < 2", "3", "tail", "end"],
        ),
        ("\ufeff<!DOCTYPE html>kept<!-- never closed <p>lost", ["kept"]),
        ('kept<a href="cut off', ["kept"]),
    ],
)
def test_parses_html_into_plain_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in (1, 2, 6):
        emissions = rng.normal(size=length)
        transitions = rng.normal(size=(length, 2, 2))
        scores = transitions + emissions[:, None, None] * [0, 1]
        path_indices = {
            path: (range(length), (0, *path[:-1]), path)
            for path in product((0, 1), repeat=length)
        }
        weights = {
            path: np.exp(scores[indices].sum())
            for path, indices in path_indices.items()
        }
        expected = np.zeros_like(scores)
        for path, weight in weights.items():
            expected[path_indices[path]] += weight / sum(weights.values())
        assert tuple(viterbi(emissions.tolist(), transitions.tolist())) == max(
            weights, key=weights.get
        )
        log_partition, marginals = compute_pairwise_marginals(
            np.concatenate([scores, scores]), np.array([length, length])
        )
        assert np.allclose(
            marginals[length:], expected
        ) and log_partition == pytest.approx(2 * np.log(sum(weights.values())))


def test_transitions_propagate_labels_to_items_without_features():
    labels = np.array([1, 1, 1, 0, 0, 0] * 9)
    feature_counts = np.array([1, 0, 0] * 18)
    weights, transitions = fit_crf(
        np.array([1, 0] * 9),
        feature_counts,
        1 - feature_counts,
        labels,
        np.full(18, 3),
        0.1,
    )
    assert [
        viterbi([weight, 0, 0], transitions[[0, 1, 1]].tolist())
        for weight in weights.tolist()
    ] == [[0] * 3, [1] * 3]


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark):
    rng = random.Random(0)
    train_rows = [(page_id, *page(rng)) for page_id in range(150)] + [
        (None, None, "x"),
        (0, "<p>x", None),
        (0, "", ""),
    ]
    extractor = fit_extractor(
        make_df(spark, PAGE_SCHEMA, train_rows + train_rows[:5]), max_pages=120
    )
    test_cases = [page(rng) for _ in range(30)] + [
        page(rng, 5000),
        (None, ""),
        ("", ""),
        ("<div>" * 50_000, ""),
    ]
    pages = make_df(
        spark, PAGE_SCHEMA, [(0, *case) for case in test_cases + test_cases[:1]]
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages, ["text", "n_chars"]), extractor
    )
    assert_same_rows(
        extracted_df.selectExpr("text = main_text AND n_chars = length(main_text)"),
        [(True,)] * 35,
    )


def test_label_by_markup_requires_exactly_one_article(spark):
    article_html = '<p>out<article><header><h1>a</h1></header><p>b<div id="Comments"><p>c</div><form>d</form></article>'
    pages = make_df(
        spark,
        PAGE_SCHEMA,
        enumerate(
            [article_html, "<p>plain", "<article>a</article><article>b</article>", None]
        ),
    )
    assert column(label_by_markup(pages), "main_text", "page_id") == [
        "a\n\nb",
        None,
        None,
        None,
    ]


def test_extractor_fitted_on_empty_table_extracts_nothing(spark):
    extractor = fit_extractor(make_df(spark, PAGE_SCHEMA))
    assert (
        extractor.main_text("<p>text") == ""
        and extract_main_text(make_df(spark, PAGE_SCHEMA), extractor).isEmpty()
    )

"""Tests for the min-cut solver against brute force, and for main text extraction across synthetic page layouts."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitewarden.llm.main_text import BlockClassifier, extract_main_text
from sitewarden.llm.min_cut import solve_min_cut
from tests.llm.corpus import random_text

TITLE = "A made-up headline"
PARAGRAPHS = [
    f"{random_text(40, 1)}.",
    "Short.",
    f"{random_text(25, 2)}.",
    f"{random_text(60, 3)}.",
]
P = [f"<p>{text}</p>" for text in PARAGRAPHS]
BODY = f"<h1>{TITLE}</h1>{''.join(P)}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(3, n)}</a>' for n in range(6))
    + "</ul>"
)
UNRELATED_PARAGRAPH = f"<p>{random_text(30, 4)}.</p>"
COMMENTS = "".join(
    f"<div><p><b>reader{n}</b></p><p>{random_text(70, 10 + n)}.</p></div>"
    for n in range(5)
)
FOOTER = "<div>© 2026 Example. All rights reserved.</div>"
FRAGMENTS = '<p> </p> <div> </div> <h1> <li> <article> <nav> <a/href=x> </a> <!-- <![ < > " = x &#'.split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article></main>"
    f"<aside>{UNRELATED_PARAGRAPH}</aside><footer>{UNRELATED_PARAGRAPH}</footer>",
    "classes": f'<div id="topNav">{LINKS}</div><div class="cookie-bar">{UNRELATED_PARAGRAPH}</div><div class="post">{BODY}</div>'
    f'<div class="post-comments">{COMMENTS}</div><div class=sidebar>{UNRELATED_PARAGRAPH}</div>',
    "no hints": f"<div>{LINKS}</div><div>We use cookies.</div><div>{BODY}</div><div><h3>About</h3>{UNRELATED_PARAGRAPH}{LINKS}</div>"
    f"<div>{COMMENTS}</div>{FOOTER}",
    "lone boxes": f"<div>{random_text(30, 8)}.</div><div>{BODY}</div><div>{random_text(30, 9)}.</div><div>{random_text(20, 7)}.</div>",
    "opaque classes": f'<div class="x1">{UNRELATED_PARAGRAPH}</div><div class="x2">{BODY}</div><div class="x3">{UNRELATED_PARAGRAPH}{UNRELATED_PARAGRAPH}</div>',
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{UNRELATED_PARAGRAPH}<tr><td colspan=3>© Example</table>",
    "flat": f"<body>{LINKS}{BODY}<h3>3 comments</h3>{UNRELATED_PARAGRAPH}{UNRELATED_PARAGRAPH}{FOOTER}</body>",
    "flat with boxes": f"<body><div>{LINKS}</div>{BODY}<div><h3>About</h3>{UNRELATED_PARAGRAPH}{LINKS}</div>{FOOTER}</body>",
    "headline apart": f'<div><h1>{TITLE}</h1><div class="x1">{"".join(P)}</div></div>'
    + '<div class="x2">'
    + f"<div class=x3>{UNRELATED_PARAGRAPH}</div>" * 9,
    "mixed names": f'<h1>{TITLE}</h1><div class="entry-content share-enabled">{"".join(P)}</div>'
    f'<div class="cookie-content">{UNRELATED_PARAGRAPH}</div>',
    "form wrapper": f'<form><div class="sidebar-layout has-nav"><div>{BODY}</div>{LINKS}</div></form>',
    "furniture inside": f'<article><header><h1>{TITLE}</h1></header>{P[0]}<div class="ad">{UNRELATED_PARAGRAPH}</div>{P[1]}'
    f"<p>Advertisement</p><div>Share this</div>{P[2]}{LINKS}{P[3]}<form><p>Your e-mail</p><button>Send</button></form>"
    f'<section id="comments"><article>{COMMENTS}</article></section></article>',
    "cut in parts": f'<h1>{TITLE}</h1><div class="t">{P[0]}{P[1]}</div><aside>{UNRELATED_PARAGRAPH}</aside>'
    f'<div class="t">{P[2]}{P[3]}</div>{FOOTER}',
    "cut without names": f"<div><h1>{TITLE}</h1><div>{P[0]}{P[1]}</div>{LINKS}<div>{P[2]}{P[3]}</div></div>{FOOTER}",
    "boxes as paragraphs": f"{LINKS}<div><h1>{TITLE}</h1>{''.join(f'<div>{text}</div>' for text in PARAGRAPHS)}</div>",
    "wrapped paragraphs": f"{LINKS}<div><h1>{TITLE}</h1>{''.join(f'<div>{p}</div>' for p in P)}</div>{FOOTER}",
    "line breaks": f"{LINKS}<div><h1>{TITLE}</h1>{'<br><br>'.join(PARAGRAPHS)}</div>{FOOTER}",
    "wide wrapper": f'<div id="content"><div>{BODY}</div><div>{COMMENTS}</div><div>{UNRELATED_PARAGRAPH}{LINKS}</div></div>',
    "teasers": f"<main><article>{BODY}</article><article><h2><a href=/>More</a></h2>{UNRELATED_PARAGRAPH}</article></main>",
    "unseen": f'<title>No</title><script>a="</p><p>no"</script><style>p{{}}</style><!-- <p>no --><article>{BODY}'
    f'<p hidden>no</p><div style="display: none">{UNRELATED_PARAGRAPH}</div><svg><text>no</text></svg>'
    "<noscript>no</noscript></article>",
}


def main_text(html, **classifier_kwargs):
    return " ".join(BlockClassifier(**classifier_kwargs).content_blocks(html))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 7)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(gains, edges):
    def cost(labels):
        unary_cost = sum(
            abs(gain) for gain, label in zip(gains, labels) if label != (gain > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(solve_min_cut(gains, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == " ".join([TITLE, *PARAGRAPHS])


def test_keeps_lists_tables_blockquotes_and_subheadings():
    inner_html = "<h2>Part</h2><ul><li>one<li>two</ul><table><tr><th>a<td>1</table>"
    inner_html += "<blockquote>said</blockquote><pre>x  y</pre>"
    for tag in ("article", "div", "td"):
        html = f"{LINKS}<{tag}>{P[0]}{inner_html}{P[3]}</{tag}>{FOOTER}"
        assert (
            main_text(html)
            == f"{PARAGRAPHS[0]} Part one two a 1 said x y {PARAGRAPHS[3]}"
        )


@pytest.mark.parametrize(
    "anchor",
    ["side-effects", "legal-status", "related-work", "discussion", "responses"],
)
@pytest.mark.parametrize(
    "section",
    [
        '<section id="{anchor}"><h2>{heading}</h2>{text}</section>',
        '<div id="{anchor}"><h3>{heading}</h3>{text}</div>',
        '<section id="{anchor}"><p>{heading}</p>{text}</section>',
        '<h2 id="{anchor}">{heading}</h2>{text}',
    ],
)
@pytest.mark.parametrize("outer", ["article", "div"])
def test_keeps_content_sections_with_boilerplate_like_names(outer, section, anchor):
    heading = anchor.replace("-", " ").capitalize()
    inner_html = section.format(anchor=anchor, heading=heading, text=P[2] + P[3])
    html = f"<nav>{LINKS}</nav><{outer}><h1>{TITLE}</h1>{P[0]}{inner_html}<h2>Outlook</h2>{P[0]}</{outer}>{FOOTER}"
    assert main_text(html) == " ".join(
        [TITLE, PARAGRAPHS[0], heading, *PARAGRAPHS[2:], "Outlook", PARAGRAPHS[0]]
    )


@pytest.mark.parametrize(
    "furniture",
    [
        f'<section id="discussion"><h2>Discussion</h2>{COMMENTS}</section>',
        f'<section id="related"><h2>Related</h2>{LINKS}</section>',
        f'<section class="related"><h2>Related</h2>{UNRELATED_PARAGRAPH}</section>',
        f'<div class="legal">{UNRELATED_PARAGRAPH}</div>',
        f"<h2>Responses</h2>{COMMENTS}",
        f"<h2>Responses</h2><p>Jo Doe says:</p>{UNRELATED_PARAGRAPH}<p>ann_7: {PARAGRAPHS[2]}</p>",
        f"<h2>2 responses</h2>{UNRELATED_PARAGRAPH}{UNRELATED_PARAGRAPH}",
    ],
)
def test_drops_boilerplate_sections_and_keeps_following_content(furniture):
    html = f"<article>{BODY}{furniture}<h2>Outlook</h2>{P[3]}</article>"
    assert main_text(html) == " ".join([TITLE, *PARAGRAPHS, "Outlook", PARAGRAPHS[3]])


def test_neighbour_smoothing_keeps_link_heavy_block():
    html = f'<article>{P[0]}<p>See <a href="/r">the whole report on it</a>.</p>{P[3]}</article>'
    assert "whole report" in main_text(html) and "whole report" not in main_text(
        html, adjacency=0, kinship=0
    )


def test_html_entities_whitespace_and_malformed_markup():
    html = '<article><p title="a>b"> 1 &lt; 2 &amp;amp;\n\t<b>caf&eacute;<i>s</b> &#x1F642;'
    html += "<br>a < b<p>next</span></div><p"
    assert main_text(html) == "1 < 2 &amp; cafés 🙂 a < b next"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_never_raises(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_edge_case_long_and_deeply_nested_pages(spark):
    lines = [f"Line {n}." for n in range(30_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{UNRELATED_PARAGRAPH}</footer>", ""),
        *[("plain", "plain")] * 2,
    ]
    cases += [
        ("<p>".join(lines), " ".join(lines)),
        ("<div><span>" * 20_000 + P[0], PARAGRAPHS[0]),
    ]
    cases += [("&#" + "9" * 5000, "\N{REPLACEMENT CHARACTER}")]
    pages = spark.createDataFrame(cases, "html string, wanted string").withColumn(
        "text", F.lit(1)
    )
    assert [row.text for row in extract_main_text(pages).collect()] == [
        text for _, text in cases
    ]
    assert extract_main_text(pages.limit(0)).collect() == []

"""All HTML pages in these tests are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import random

import numpy as np
import pytest

from facetwire.llm.html_extraction import (
    extract_main_text,
    gaussian_smooth,
    parse_main_text,
    two_means_threshold,
)
from tests.llm.corpus import make_df, make_text, records, with_conflicting_columns

BLOCKS = [
    "A headline",
    make_text(1, 70),
    "Short.",
    make_text(2, 90),
    make_text(3, 40),
    "End.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{make_text(i, 2)}</a></li>' for i in range(6))
    + "</ul>"
)
BOILERPLATE_HTML = (
    f'<div><div><span>{make_text(4, 5)}</span> <a href="/x">More</a></div></div>'
)
COMMENTS_HTML = "".join(
    f"<div><div><b>Ada</b> <i>today</i></div><div><p>{make_text(n, 45)}</p></div></div>"
    for n in range(5, 9)
)

LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p{{}}</style><script>let a = "</p>";</script></head><body>
        <header><h1>Site</h1><p>{make_text(5)}</p></header><nav>{LINKS_HTML}</nav><div class="cookie-bar"><p>{make_text(6)}</p></div>
        <main><article>{ARTICLE_HTML}<div class="shareButtons">Tell a friend</div><footer>{make_text(7)}</footer></article>
        <section id="comments"><article><p>{make_text(8, 900)}</p></article></section></main>
        <aside><p>{make_text(9, 300)}</p></aside><form><label>{make_text(10)}</label></form><footer>{make_text(11)}</footer>""",
    "unnamed divs": f"<div>{LINKS_HTML}</div>{BOILERPLATE_HTML}<div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div>{BOILERPLATE_HTML}",
    "unnamed remarks": f'<div class="a">{LINKS_HTML}</div><div class="b">{ARTICLE_HTML}</div><div class="c">{COMMENTS_HTML}</div>',
    "bare remarks": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div><div><p>{make_text(5, 50)}</p></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{BOILERPLATE_HTML}<tr><td>{make_text(5, 6)}</table>",
    "flat": f"<body>{LINKS_HTML}{ARTICLE_HTML}{BOILERPLATE_HTML}",
    "line breaks": f"<div>{LINKS_HTML}</div><div>{'<br><br>'.join(BLOCKS)}</div>{BOILERPLATE_HTML}",
    "a div per block": f"<div>{LINKS_HTML}</div><div><div>{'</div><div>'.join(BLOCKS)}</div></div>{BOILERPLATE_HTML}",
    "headline apart": f"{LINKS_HTML}<div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div>{BOILERPLATE_HTML}",
    "sections": f"{LINKS_HTML}<section>{ARTICLE_HTML.replace('<p>Short', '</section><section><p>Short')}</section>{BOILERPLATE_HTML}",
    "advert inside": "<div>"
    + ARTICLE_HTML.replace(
        "<p>Short", f'<div class="ad">{make_text(5)}</div>{LINKS_HTML}<p>Short'
    )
    + "</div>",
    "wrapped": f'<body class="sidebar"><form><div class="sidebar-layout">{LINKS_HTML}<div>{ARTICLE_HTML}</div></div></form>',
    "teasers": f"<article><h2>Other</h2><p>{make_text(5, 20)}</p></article><article>{ARTICLE_HTML}</article>",
    "unclosed": f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML.replace('</p>', '').replace('<p>', '<p><b>')}</span><a href='/cut",
    "deep": "<div>" * 5000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert parse_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "part", ["<section>{}</section>", '<div class="part">{}</div>', "<div>{}</div>"]
)
@pytest.mark.parametrize(
    "closing", ["<p>{}</p>", "{}", "<div><div><div><p>{}</p></div></div></div>"]
)
def test_keeps_short_sections_adjacent_to_long_section(part, closing):
    first, *middle, last = blocks = [make_text(i, 85) for i in range(12)]
    sections = (
        f"<p>{first}</p>",
        "".join(f"<p>{block}</p>" for block in middle),
        closing.format(last),
    )
    assert (
        parse_main_text(
            f"{LINKS_HTML}<main>{''.join(map(part.format, sections))}</main>{BOILERPLATE_HTML}"
        ).split("\n")
        == blocks
    )


def test_decodes_entities_and_collapses_whitespace():
    html = "<p> Fish\n &amp;amp;\t<b>ch</b>ips&nbsp;&#8364;5 <!-- x --><span hidden>no</span>&lt;p&gt; </p>"
    assert parse_main_text(html) == "Fish &amp; chips €5 <p>"


def test_includes_lists_and_tables_in_article():
    html = f"{LINKS_HTML}<div><p>Intro.</p><ul><li>{make_text(1)}<li>{make_text(2)}</ul><table><tr><td>1<td>2</table></div>"
    assert parse_main_text(html).split("\n") == [
        "Intro.",
        make_text(1),
        make_text(2),
        "1",
        "2",
    ]


def test_selects_first_region_on_tie():
    assert (
        parse_main_text(
            "<article><p>one two</p></article><br><br><article><p>two one</p></article>"
        )
        == "one two"
    )


def test_parser_handles_fuzzed_markup():
    rng = random.Random(0)
    fragments = "<p> </p> <div> </div> <li> <td> <tr> <a <b> </b> </a> <![ <!-- <! <? </ > &# &#x110000; <script> <svg>"
    fragments += " <br/> <article> <nav> <h1> </> <div/>"
    fragments = [*fragments.split(), "text ", make_text(1), "\x00", "&#" + "9" * 5000]
    for _ in range(3000):
        assert isinstance(
            parse_main_text("".join(rng.choices(fragments, k=rng.randint(0, 25)))), str
        )


def test_smoothing_spreads_peak_and_threshold_separates_clusters():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), 1.0)
    assert smoothed.sum() == pytest.approx(1) and smoothed[2] / smoothed[
        3
    ] == pytest.approx(np.exp(-0.5))
    assert two_means_threshold(np.array([5.0, 0.5, 1.0, 6.0, 4.5])) == 1.0


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    paragraphs = [make_text(i) for i in range(5000)]
    pages = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        "plain",
        "plain",
        "<p>" + "<p>".join(paragraphs),
    ]
    rows = records(
        extract_main_text(
            with_conflicting_columns(
                make_df(spark, [(html,) for html in pages], "html string"), "text"
            )
        )
    )
    assert [row["text"] for row in rows] == [
        "",
        "",
        "",
        "plain",
        "plain",
        "\n".join(paragraphs),
    ]
    assert all(row["row"] == "given" for row in rows)
    assert extract_main_text(make_df(spark, [], "html string")).isEmpty()

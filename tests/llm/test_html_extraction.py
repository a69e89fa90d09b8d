import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from studbook.llm.html_extraction import (
    find_dense_lines,
    extract_page_text,
    smooth_ratios,
)
from studbook.llm.queries import main_texts
from studbook.sources.tables import read_table
from tests.llm.support import prose

BLOCKS = ["A headline", prose(1, 60, 99), "Yes.", prose(2, 45, 99)]
BLOCKS += ["Part two", prose(3, 80, 99), "End."]
TAGS = ["h1", "p", "p", "p", "h2", "p", "p"]
PARTS = [f"<{tag}>{text}</{tag}>" for tag, text in zip(TAGS, BLOCKS)]
TEMPLATE_FIELDS = {
    "title": PARTS[0],
    "body": "".join(PARTS[1:]),
    "first": "".join(PARTS[1:4]),
    "second": "".join(PARTS[4:]),
    "wrapped": "".join(f'<div class="para">{part}</div>' for part in PARTS[1:]),
    "divs": "".join(f"<div>{text}</div>" for text in BLOCKS[1:]),
    "broken": "<br><br>".join(BLOCKS[1:]),
    "menu": "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(7))
    + "</ul>",
    "bar": " | ".join(f'<a href="/{n}">Link {n}</a>' for n in range(4)),
    "blurb": prose(9, 30, 99),
    "remarks": "".join(
        f'<div class="k"><a href="/u">user{n}</a><p>{prose(20 + n, 70, 99)}</p></div>'
        for n in range(6)
    ),
}
LAYOUTS = [
    "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{title}<p>By me</header>"
    "{first}<aside>{blurb}</aside>{second}<footer>{blurb}</footer></article>"
    "<section>{remarks}</section></main><footer>{blurb}</footer>",
    '<div id="cookieNotice">{blurb}</div><div class="page has-sidebar"><div class="post">{title}'
    '{first}<div class="ad-slot">{blurb}</div>{second}<form><p>{blurb}<input></form></div>'
    '<div class="sidebar"><p>{blurb}</div><div id="comments">{remarks}</div></div>',
    '<div class="q">{menu}</div><div class="w">{blurb}</div><div class="e">{title}{body}</div>'
    '<div class="r">{remarks}</div><div class="t">{bar}<br>{blurb}</div>',
    "<div>{menu}</div><div>{blurb}</div><div>{title}{body}</div>"
    "<div>{remarks}</div><div>{blurb}</div>",
    "<table><tr><td colspan=2>{bar}<tr><td>{menu}<td>{title}{broken}<tr><td>{blurb}</table>",
    '<form id="all"><div class="nav">{menu}</div><div class="content-sidebar-wrap">'
    '<div class="text">{title}{body}</div><div class="sidebar">{blurb}</div></div></form>',
    '<div>{menu}</div><div class="story">{title}<div class="text">{wrapped}</div></div><p>{blurb}',
    "<div>{bar}</div><div>{title}<section>{first}</section>"
    "<section>{second}</section></div><p>{blurb}",
    "<nav>{menu}<article>{title}{body}<div>{bar}</div>"
    "<section><h3>6 comments</h3>{remarks}</section>",
    "<article><h2>Other</h2>{blurb}</article><article>{title}{body}{menu}</article>"
    "<article>{remarks}</article>",
    '<div class="q">{menu}</div><div class="e">{title}{divs}</div><div class="t">{blurb}</div>',
    '<div class="q">{bar}</div><div class="e">{title}<div class="x">{first}</div>'
    '<div class="advert">{blurb}</div><div class="y">{second}</div></div>'
    '<div class="t">{blurb}</div>',
    "<article>{title}{body}<section><article>{remarks}</article></section></article>",
    "{menu}{title}{body}<hr>{bar}",
    "<main><div>{title}{body}</div><div><p>{blurb}</p>{menu}</div></main>",
    '<header><h1>Site</h1></header><div>{blurb}</div>{menu}<div class="post-header">{title}</div>'
    '<div class="post-body">{body}</div>',
    '<div class="c1">{blurb}</div><div class="c2">{title}{first}<div><a href=/>Buy now</a></div>'
    '{second}</div><div class="c3">{blurb}</div>',
    "<article>{title}{body}<div><h3>Your views</h3><div><b>Ann</b><p>{blurb}</div></div></article>",
]


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
@pytest.mark.parametrize("gap", ["", "\n  "], ids=["minified", "indented"])
def test_extracts_full_article_from_each_layout(layout, gap):
    page = f"<html><head><title>Title</title></head><body>{layout.format(**TEMPLATE_FIELDS)}</body></html>"
    assert extract_page_text(page.replace("><", f">{gap}<")).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("just text", "just text"),
        ("<nav><a href=/>Home</a></nav><footer>Small print</footer>", ""),
        (
            "<p> a&amp;lt;\n\tb&nbsp;<b>c</b>d &#x1F600;&eacute; <p>e<br>f",
            "a&lt; b cd 😀é\ne\nf",
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><p>a<!-- <p>b --><span hidden>c</span>',
            "a",
        ),
        ("<p>See <a href=/>this page</a> now.<p><a href=/>A lone link</a><p>b", None),
        (
            "<![odd[ x ]]><p>a &#" + "9" * 5000 + "; <a hre",
            "a \N{REPLACEMENT CHARACTER}",
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("<p>word " * 50_000, "\n".join(["word"] * 50_000)),
    ],
    ids=range(9),
)
def test_normalises_text_and_handles_malformed_html(page, text):
    assert extract_page_text(page) == (
        "See this page now.\nA lone link\nb" if text is None else text
    )


@given(
    st.lists(
        st.sampled_from(
            "p a div article main nav h1 td li br script svg form body section".split()
        ).flatmap(
            lambda tag: st.sampled_from(
                [f"<{tag}>", f"</{tag}>", f"<{tag} href class=ad>"]
            )
        )
        | st.text("ab <>&#!-[/", max_size=5)
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(parts):
    text = extract_page_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_smoothing_keeps_short_line_in_dense_text_and_drops_menu():
    ratios = np.array([0, 0, 1, 0, 0, 5, 6, 1, 6, 5, 0, 0.0])
    assert np.flatnonzero(find_dense_lines(smooth_ratios(ratios, 1.0))).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    rows_by_page_id = {
        row.page_id: row for row in main_texts(spark, sample_dir).collect()
    }
    for page in read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(rows_by_page_id[page.page_id]) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )

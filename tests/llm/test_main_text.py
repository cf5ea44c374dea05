"""Tests for main text extraction. All HTML pages are synthetic, including the malformed ones."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mailclock.llm.main_text import find_content_span, extract_main_text, main_text
from tests.llm.corpus import generate_text, with_extra_columns
from tests.support import rows

BLOCKS = ["A title", generate_text(70, 1), "Short.", generate_text(90, 2), "The end."]
ARTICLE = "\n\n".join(BLOCKS)
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ELEMENTS = [f"<h1>{BLOCKS[0]}</h1>", *(f"<p>{block}</p>" for block in BLOCKS[1:])]
DIV_WRAPPED_ELEMENTS = [f"<div>{element}</div>" for element in ELEMENTS]
LINKS = "".join(f'<li><a href="/{i}">{generate_text(2, i)}</a></li>' for i in range(8))
ASIDE = generate_text(20, 3)
COMMENT = generate_text(400, 4)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><article>{BODY}</article>"
    f"<aside>{ASIDE}</aside><section id=comments><article><p>{COMMENT}</article></section><footer>{ASIDE}",
    "named boxes": f'<div class="cookie-notice">{ASIDE}</div><div id="content">{BODY}</div>'
    f"<div class='readerComments'><p>{COMMENT}</p></div><form><p>{ASIDE}</p><input></form>",
    "unnamed boxes": f"<div><p>{ASIDE}</p></div><div><ul>{LINKS}</ul></div><div><div>{BODY}</div>"
    f"<div><div><p>{ASIDE}</p></div><div><p>{ASIDE}</p></div></div></div><div>{ASIDE}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>{ASIDE}</table>",
    "interrupted": "<div>"
    + BODY.replace(
        "<p>Short",
        f'<div class="ad">{ASIDE}</div><div><img src=x></div><ul>{LINKS}</ul><p>Short',
    )
    + f"</div><div>{ASIDE}</div>",
    "line breaks": f"<div>{'<br> <br/>'.join(BLOCKS)}</div>",
    "boxed paragraphs": "".join(f"<div>{block}</div>" for block in BLOCKS),
    "a box for each paragraph": ELEMENTS[0] + "".join(DIV_WRAPPED_ELEMENTS[1:]),
    "a box for the headline too": f"<div><p>{ASIDE}</p></div>"
    + "".join(DIV_WRAPPED_ELEMENTS),
    "two boxes for each paragraph": ELEMENTS[0]
    + "".join(f"<div>{div}</div>" for div in DIV_WRAPPED_ELEMENTS[1:]),
    "paragraph boxes between others": f"<div><p>{ASIDE}</div><div>{''.join(DIV_WRAPPED_ELEMENTS)}</div><div><p>{ASIDE}</div>",
    "last paragraph box unclosed": "".join(DIV_WRAPPED_ELEMENTS).removesuffix(
        "</p></div>"
    ),
    "wrapped": f'<body class="has-sidebar"><form><div class="with-ads"><main>{BODY}</main>{ASIDE}</div></form>',
    "page-wide form": f'<FORM><div class="post tag-social has-comments">{BODY}</div><div>{ASIDE}</div></FORM>',
    "titled": f"<article><header><h1>{BLOCKS[0]}</h1>by nobody</header>"
    + BODY.partition("</h1>")[2],
    "headlines beside the article": f"<main>{BODY}<aside><header><h1>More</h1></header></aside>"
    f"<section id=comments><h1>Said</h1><p>{COMMENT}</section><div hidden><h1>Thanks</h1></div></main>",
    "announced comments": f"<div>{BODY}</div><div><h3>2 Comments</h3><div><p>{COMMENT}</div><p>{ASIDE}</div>",
    "comments in the article": f"<article>{BODY}<h2><span>Leave a reply</span></h2><p>{COMMENT}</article>",
    "related stories": f"<main><div><h4>Most read:</h4><p>{ASIDE}</div>{BODY}<h2>Related posts</h2><p>{ASIDE}</main>",
    "layout names": f'<div class="layout-sidebar"><div class="post comments-open">{BODY}</div></div><div>{ASIDE}</div>',
    "unclosed": f"<div class=ad>{ASIDE}</div><ARTICLE>"
    + BODY.replace("</p>", "<br>").replace("<p>", "<P><b>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article(layout):
    head = '<!DOCTYPE html><head><title>Name</title><style>p{}</style><script>a="</p><p>x";</script></head>'
    assert main_text(f"{head}<!-- <p>x -->{LAYOUTS[layout]}") == ARTICLE


def test_single_paragraph_article_excludes_siblings():
    sibling = f"<div><p>{ASIDE}</p></div>"
    assert (
        main_text(f"{sibling}<div><article><p>{BLOCKS[1]}</p></article></div>{sibling}")
        == BLOCKS[1]
    )


def test_preserves_article_text_that_mentions_comments():
    html = f"<h1>Comments</h1><p>{BLOCKS[1]}<h2>Comments on the plan</h2><p>Comments<p>{BLOCKS[3]}"
    assert main_text(html).split("\n\n") == [
        "Comments",
        BLOCKS[1],
        "Comments on the plan",
        "Comments",
        BLOCKS[3],
    ]


def test_finds_content_span_boundaries():
    lengths = [9, 0, 0, 0, 5, 80, 0, 3, 0, 0, 0, 12]
    assert lengths[find_content_span(lengths, 3, 0.4)] == [0, 0, 0, 5, 80, 0, 3]
    tied = [50, 0, 0, 0, 1, 0, 0, 0, 50]
    assert tied[find_content_span(tied, 3, 1.0)] == tied
    assert (
        find_content_span([0, 0], 3, 0.4)
        == find_content_span([], 3, 0.4)
        == slice(0, 0)
    )


def test_handles_inline_markup_entities_and_whitespace():
    html = (
        '<p title="a > b">un<i>broken</i> &lt;p&gt; &amp;amp; caf&#233;\n\t 1 < 2<br>x '
    )
    html += "<a href=/y>link</a><span hidden>no"
    assert main_text(html) == "unbroken <p> &amp; café 1 < 2 x link"


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "div",
                "a",
                "br",
                "script",
                " ",
                '="',
                "<!--",
                "&#",
                "9",
                "/",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert (
        all(block and block == " ".join(block.split()) for block in text.split("\n\n"))
        or text == ""
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b>x", "</i>", '<a href="', "<!--", "<script ", "<", "&#" + "9" * 5000],
)
def test_parses_pathological_markup_in_one_pass(unit):
    assert main_text(f"<p>{BLOCKS[1]}</p>" + unit * (300_000 // len(unit))).startswith(
        BLOCKS[1]
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(20, seed) for seed in range(10_000)]
    records = [
        (None, BODY),
        (1, None),
        (2, ""),
        (3, "<nav>menu</nav>"),
        (4, "bare"),
        (4, "bare"),
    ]
    records.append((5, "<p>".join(paragraphs)))
    pages = with_extra_columns(
        spark.createDataFrame(records, "page_id long, html string"), "text"
    )
    assert rows(extract_main_text(pages), "page_id", "text") == [
        (None, ARTICLE),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "bare"),
        (4, "bare"),
        (5, "\n\n".join(paragraphs)),
    ]
    assert rows(extract_main_text(pages.limit(0))) == []

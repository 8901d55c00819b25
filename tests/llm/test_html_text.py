"""Tests for main-content extraction from sample and synthetic HTML pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from standin.llm import html_text
from standin.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, sample_folder, collect_sorted_tuples

FIRST_PARAGRAPH = "The ferry left at dawn, heavy with timber, and did not return. Nobody on the quay could say why."
SECOND_PARAGRAPH = "By noon, the harbour master had sent two boats, a kite and, in the end, a pigeon. All came back."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Lost ferry\n{FIRST_PARAGRAPH}\nNo.\n{SECOND_PARAGRAPH}"
LINKS = "".join(
    f'<li><a href="/{number}">Another story, number {number}</a>'
    for number in range(12)
)
COMMENT = "<p>I was there, and I must say, with respect, that it was quite different, in many ways. Really, it was.</p>"

FRAGMENTS = [
    *"<>/&;\"'= x",
    "<p>",
    "</p>",
    "<li>",
    "<h1>",
    "<div",
    "<![",
    "<!--",
    "<script>",
    "<a href>",
    "&#",
]
LAYOUTS = {
    "semantic tags": f"""<!DOCTYPE html><html><head><title>Site</title><script>var p = "</p>";</script></head><body>
        <header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><div class="ad">Buy now, or later.</div><main><article>
        <header><h1>Lost ferry</h1><p>By someone</p></header>{BODY}<aside>See also</aside><footer>Tags</footer>
        <section id="comments"><article>{COMMENT * 9}</article></section></article></main>
        <footer>&copy; Site</footer>""",
    "named divisions": f"""<div id="page" class="has-sidebar"><div class="cookieNotice">We use cookies, sorry.</div>
        <div class="post"><h1>Lost ferry</h1><div class="entry">{BODY}</div></div>
        <div class="comment-list">{COMMENT * 9}</div><div class="sidebar">{COMMENT}</div></div>""",
    "meaningless names": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="q"><p>Sale today</p></div>
        <div class="k"><h1>Lost ferry</h1>{BODY}</div><div class="z">{COMMENT}</div><div>All rights reserved</div>""",
    "no names at all": f"""<title>Lost ferry | Site</title><div><ul>{LINKS}</ul></div><div><p>Sale today</p></div>
        <div><h1>Lost ferry</h1>{BODY}</div><div>{COMMENT * 9}</div><div>All rights reserved</div>""",
    "a table in a form": f"""<form><table><tr><td class="l"><ul>{LINKS}</ul><td class="m"><h1>Lost ferry</h1>
        <p>{FIRST_PARAGRAPH}<p>No.<p>{SECOND_PARAGRAPH}<tr><td class="f"><p>Imprint</table></form>""",
    "line breaks": f"<div><ul>{LINKS}</ul></div><div class=t><b>Lost ferry<br>{FIRST_PARAGRAPH}<br><br>No.<br/>{SECOND_PARAGRAPH}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("tag", ["article", "main"])
def test_prefers_long_div_over_teaser_in_semantic_tag(tag):
    teaser = f"<{tag}><p>Next week: the lighthouse keeper, her goat, and the longest night of the year.</p></{tag}>"
    story = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>" * 15
    assert extract_page_text(f"{teaser}<div>{story}</div>") == "\n".join(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 15
    )


def test_prefers_article_tag_when_text_lengths_are_similar():
    assert (
        extract_page_text(
            f"<div><p>{SECOND_PARAGRAPH[:70]}</p></div><article><p>{FIRST_PARAGRAPH}</p></article>"
        )
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize(
    "page",
    [
        f'<article class="post has-comments"><h1>Lost ferry</h1>{BODY}</article><div id=comments>{COMMENT * 40}</div>',
        f'<div class="post has-comments"><h1>Lost ferry</h1>{BODY}</div><ol class=commentlist>{COMMENT * 40}</ol>',
        f'<h1>Lost ferry</h1><article class="post category-social tag-search">{BODY}</article>',
        f"""<article><h1 id="search">Lost ferry</h1><p>{FIRST_PARAGRAPH}</p><section id="side-effects"><p>No.</p></section>
            <div class="ad-mpu">Sale today</div><div class="related-work"><p>{SECOND_PARAGRAPH}</p></div>
            <div class="ad">{COMMENT}</div><div role="navigation">{COMMENT}</div></article>""",
    ],
)
def test_keeps_article_with_boilerplate_keyword_in_class_or_id(page):
    assert extract_page_text(page) == ARTICLE


def test_ignores_inline_class_names_and_returns_no_text_for_ad_only_page():
    assert (
        extract_page_text('<p>Do <span class="alert">not</span> mix them.</p>')
        == "Do not mix them."
    )
    assert (
        extract_page_text(f'<div class="ad">{COMMENT * 3}</div><article></article>')
        == ""
    )


@given(
    st.lists(
        st.lists(st.text("ab ,.", min_size=1, max_size=60), min_size=1, max_size=5),
        min_size=1,
        max_size=6,
    )
)
def test_selects_by_text_and_punctuation_ratios_without_markup_hints(divs):
    divs = [[" ".join(f"x{text}".split()) for text in div] for div in divs]
    page = "".join(
        f"<div class={name}><p>{'<p>'.join(div)}</div>"
        for name, div in zip("klmnop", divs)
    )

    def score_div(div):
        length = sum(map(len, div))
        n_punctuation = sum(text.count(",") + text.count(".") for text in div)
        return (
            length
            * length
            / len(div)
            * (1 + n_punctuation)
            * (1 + n_punctuation / len(div))
        ) ** 0.25

    expected = [
        text
        for div in divs
        if score_div(div) >= 0.501 * max(map(score_div, divs))
        for text in div
    ]
    assert extract_page_text(page, threshold=0.501) == "\n".join(expected)


def test_extracts_sample_articles_and_relies_on_scoring_to_exclude_ads(monkeypatch):
    pages = pq.read_table(f"{sample_folder('sf0.01')}/pages.parquet")[
        "html"
    ].to_pylist()

    def get_expected_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    assert [extract_page_text(page) for page in pages] == [
        get_expected_text(page) for page in pages
    ]
    monkeypatch.setattr(
        html_text, "_smooth", lambda paths, readable, *_: dict.fromkeys(readable, 1)
    )
    assert all(extract_page_text(page) != get_expected_text(page) for page in pages)


def test_preserves_block_order_and_strips_markup():
    page = """<article><h2>A &amp; B</h2><p> one\n\t<em>tw</em>o&nbsp;<a href="/">&#x33;</a> &lt;p&gt; </p><!-- no -->
        <ul><li>item<ul><li>inner</ul><li>last</ul><p hidden>no</p>
        <p>end<button>no</button><style>p {}</style></article>"""
    assert extract_page_text(page) == "A & B\none two 3 <p>\nitem\ninner\nlast\nend"


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalises_whitespace_in_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments)).split("\n")
    )


def test_extracts_full_text_for_every_row(spark):
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", f"<nav><ul>{LINKS}</ul></nav><footer>{FIRST_PARAGRAPH}</footer>"),
        (4, "u", "just text"),
        (4, "u", "just text"),
        (5, "u", "<div>" * 5000 + "deep"),
        (None, "u", f"<p>{FIRST_PARAGRAPH}" * 15_000),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )
    result_df = extract_main_text(pages_df.withColumn("text", pages_df.url))
    expected = [
        "\n".join([FIRST_PARAGRAPH] * 15_000),
        "",
        "",
        "",
        "just text",
        "just text",
        "deep",
    ]
    assert [text for _, _, text in collect_sorted_tuples(result_df)] == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []

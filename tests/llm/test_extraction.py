from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm.extraction import extract_main_text, extract_page_text
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_prose

# All pages in this module are synthetic, including their notices and reader comments.
ONE, TWO, THREE, NOISE = (make_prose(seed, 45) for seed in range(4))
ARTICLE = f"Title\n{ONE}\nShort.\n{TWO}\n{THREE}"
BODY = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = "<ul>" + f'<li><a href="/x">{NOISE[:60]}</a></li>' * 12 + "</ul>"
BOILERPLATE = f"<div><p>{NOISE}</p></div>" * 9

LAYOUTS = {
    "semantic": f"""<head><title>T</title><style>p{{}}</style><script>x='</p>'</script></head>
        <header><h1>Site</h1></header><nav>{LINKS}</nav><article><h1>Title</h1>{BODY}</article>
        <aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>""",
    "named divs": f"""<body class="has-sidebar"><div id="cookieNotice"><p>{NOISE}</p></div>
        <div class="post tag-social"><h1>Title</h1><div class="entry-content">{BODY}</div></div>
        <div id="comments">{BOILERPLATE}</div></body>""",
    "nameless divs": f"<div>{LINKS}</div><div><h1>Title</h1>{BODY}</div><div>Imprint and terms of this site</div>",
    "nameless comments": f"""<div class="x1"><h1>Title</h1>{BODY}</div>
        <div class="x2">{f'<div><a href="/u">someone</a><p>{NOISE[:150]}</p></div>' * 5}</div>""",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<tr><td>Imprint of this site</table>",
    "split by an advert": f"""<div><div class="c"><h1>Title</h1><p>{ONE}</p><p>Short.</p></div>
        <div class="ad-slot">{NOISE}</div><div class="c"><p>{TWO}</p><p>{THREE}</p></div></div>""",
    "split into unlike parts": f"""<div><div class="x1"><h1>Title</h1><p>{ONE}</p></div>
        <div class="x2"><p>Short.</p><p>{TWO}</p><p>{THREE}</p></div></div>""",
    "furniture inside": f"""<article><header><h1>Title</h1><p>By someone</p></header>
        <p>{ONE}<span hidden>no</span></p><form><p>{NOISE}</p></form>
        <section><h2>Short.</h2><blockquote><p>{TWO}</p></blockquote></section><ul><li>{THREE}</ul>{LINKS}
        <p style="display: none">{NOISE}</p><section class="comments">{BOILERPLATE}</section></article>""",
    "unclosed tags": f"""<article><h1>Title<p><b>{ONE}<br><p>Short.</b><p>{TWO}<!-- <p>no --><p>{THREE}</article>
        <footer>x""",
    "line breaks": f"<div>{LINKS}</div><div><h1>Title</h1>{ONE}<br><br>Short.<br/> <br/>{TWO}<p>{THREE}</div>",
    "divs as paragraphs": f"<div>{LINKS}</div><div><h1>Title</h1>{BODY.replace('p>', 'div>')}</div>",
    "all in a form": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "main in a misnamed wrapper": f"""<div class="content-sidebar"><main><h1>Title</h1>{BODY}</main>
        <div>{NOISE}</div></div>""",
    "misnamed wrapper without main": f"""<div class="sidebar-right"><div><h1>Title</h1>{BODY}</div></div>
        <div>Imprint and terms of this site</div>""",
    "headline in a named header": f"""<div id="header"><h1>Site</h1></div><div class="post">
        <div class="post-header"><h1>Title</h1><p>By someone</p></div><div class="post-body">{BODY}</div></div>""",
    "comments as nested articles": f"""<article><h1>Title</h1>{BODY}
        <section>{f'<article><p>{NOISE}</p><p>{NOISE}</p></article>' * 3}</section></article>""",
    "comments in microdata": f"""<div><h1>Title</h1>{BODY}<div itemprop="comment">{BOILERPLATE}</div></div>""",
    "long comments under a heading": f"<div><h1>Title</h1>{BODY}</div><div><h3>9 Comments</h3>{BOILERPLATE}</div>",
    "comments that follow on": f"<article><h1>Title</h1>{BODY}<h2>Reader comments (9)</h2>{BOILERPLATE}</article>",
}
FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <h1> <br> <svg> </svg> <![x <!-- < & x".split()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_keeps_content_that_resembles_comment_sections():
    assert (
        extract_page_text(f"<article><h1>Title</h1><article>{BODY}</article></article>")
        == ARTICLE
    )
    assert extract_page_text(
        f"<article><h1>Comments</h1>{BODY}</article>"
    ) == ARTICLE.replace("Title", "Comments")
    assert extract_page_text(
        f"<div><p>{ONE}</p><h2>Comments in code</h2><p>{TWO}</p></div>"
    ).endswith(TWO)


def test_decodes_html_entities_once_and_strips_inline_markup():
    html = '<p> Fish &amp;amp;\n\tch<i>ip</i>s&nbsp;&#233;&#x41; <a href="/">here</a>,<br>1 &lt; 2 </p>'

    assert extract_page_text(html) == "Fish &amp; chips éA here, 1 < 2"


@pytest.mark.parametrize(
    "html",
    [
        "",
        "<html></html>",
        f"<nav>{LINKS}</nav><footer>{NOISE}</footer>",
        f"<div>{LINKS}</div>",
    ],
)
def test_returns_empty_text_for_page_without_article(html):
    assert extract_page_text(html) == ""


def test_extracts_deeply_nested_and_long_pages_without_truncation():
    assert extract_page_text("<div><b>" * 20_000 + ONE) == ONE
    assert extract_page_text(f"<p>{ONE}" * 20_000).count("\n") == 19_999
    assert extract_page_text(f"<p>a&#{'9' * 5000};b") == "a�b"


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments))


def test_extract_main_text_preserves_rows_and_other_columns(spark):
    rows = [
        (None, None, "old"),
        (1, "<p>a</p>", "old"),
        (1, "<p>a</p>", "old"),
        (2, "", "old"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")

    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (None, ""),
        (1, "a"),
        (1, "a"),
        (2, ""),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()

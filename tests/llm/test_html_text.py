"""Test HTML-to-text rendering on synthetic pages, including malformed ones."""

import html
import random

import pytest
from pyspark.sql.functions import lit

from yearbook.llm.html_text import extract_text, render_html

RENDERING_CASES = {
    "<h1>Title</h1>a <b>b</b>c\n d<div>e</div><div>f</div>": "Title\n\na bc d\ne\nf",
    "<p>one<p><b>two<br>three<br><p>four</b> five</p>six": "one\n\ntwo\nthree\n\nfour five\n\nsix",
    "a<br><br>b</p>c<hr>d": "a\n\nb\n\nc\n\nd",
    "<div>a<br></div><div>b</div>": "a\nb",
    "<pre>\n  x  y\n\nz</pre>after": "  x  y\n\nz\n\nafter",
    "&copy; a&nbsp;b &amp;lt; &#x1F30D; 1 < 2": "© a\N{NO-BREAK SPACE}b &lt; 🌍 1 < 2",
    "<!DOCTYPE html><head><title>t</title><script>x='</p>'</script><body>a<!-- <p>b -->c": "ac",
    "<a title='x>y' href=/a?b=c>link</a><img alt=picture><textarea><b></textarea>": "link<b>",
    "<p hidden>a<p>b<span style='color:red; DISPLAY : none'>c</span>": "b",
    "<div style='visibility:hidden'>a<i style='visibility:visible'>b</i></div>c": "b\nc",
    "<template><p>a</template><noscript>b</noscript><dialog>c</dialog>d": "d",
    "<details><summary>a</summary>b</details><details open>c</details>": "a\nc",
    "<svg><title/><desc>a</desc><text>b</text></svg><span style='display:block'>c</span>": "b\nc",
    "<span hidden><div>a</span>b": "b",
    "<ul><li>a<br>b<ol start=9><li>c<li><p>d</ol><li hidden>e<li></li><li>f</ul>g": (
        "* a\n  b\n  9. c\n  10. d\n* f\n\ng"
    ),
    "<dl><dt>a<dd>b<dt>c</dl>": "a\nb\nc",
    "<table><caption>Sizes<tr><th>Name<th>n<tr><td>Arvia Major<td>5<tr><td><td>70</table>": (
        "Sizes\nName         n\nArvia Major  5\n             70"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<tr><td>日本<td>c<br>d</table>": (
        "a  wide cell\n   日本  c\n         d"
    ),
    "<table>stray<tr><td><table><td>a<td>b<tr><td>cc</table><td>d</table>": "stray\na   b  d\ncc",
    "<ul><li><table><td>a<td>b<tr><td>c</table></ul>": "* a  b\n  c",
    "<td>a</td></div><p>b<!-- never closed <p>c": "a\n\nb",
}


@pytest.mark.parametrize("page", RENDERING_CASES)
def test_renders_expected_text(page):
    assert render_html(page) == RENDERING_CASES[page]


def test_malformed_html_renders_each_visible_word_exactly_once():
    rng = random.Random(7)
    tags = "p div b li ul ol table tr td th caption tbody pre br h1 dd button select option".split()
    for _ in range(1500):
        words = [f"<w{n}&>" for n in range(25)]
        random_tags = (rng.choice(["", "", "/"]) + rng.choice(tags) for _ in words)
        page = "".join(
            f"<{tag}> {html.escape(word)} " for tag, word in zip(random_tags, words)
        )
        assert sorted(
            word for word in render_html(page).split() if "w" in word
        ) == sorted(words)


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>x</i>", "<ul><li>x", "<td>x", "<td rowspan=9>x<tr>", "<td>x<table>"],
)
def test_renders_deep_and_wide_pages_without_truncation(piece):
    assert render_html("<table>" + piece * 20_000).count("x") == 20_000


def test_extracts_text_for_every_row(documents):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, "<p>c" * 50_000),
    ]
    pages = documents(rows, "page_id", "html").withColumns(
        {"text": lit(0), "result": lit(0)}
    )
    texts = sorted(row.text for row in extract_text(pages).collect())
    assert texts == ["", "", "a", "b", "b", "\n\n".join("c" * 50_000)]
    assert extract_text(pages.limit(0)).isEmpty()

"""Tests for extracting tables from an HTML page. The malformed markup is synthetic."""

import random
import time

import pytest

from yearbook.sources.html_tables import extract_page_tables


def test_cell_text_matches_browser_rendering():
    cells = [
        "<b>1</b>,000",
        "a<BR/>b",
        " x&nbsp;\n y ",
        "&lt;i&gt;",
        "1 < 2",
        "&amp;lt;",
        "",
    ]
    [table] = extract_page_tables(
        f"<table><tr>{''.join(f'<td>{c}</td>' for c in cells)}</tr></table>"
    )
    assert table["rows"] == [["1,000", "a b", "x y", "<i>", "1 < 2", "&lt;", ""]]


def test_headers_require_first_row_of_only_th_cells():
    with_header, mixed = extract_page_tables(
        "<table><tr><th>a<tr><th>b</table><table><tr><th>a<td>b</table>"
    )
    assert (with_header["headers"], with_header["rows"]) == (["a"], [["b"]])
    assert (mixed["headers"], mixed["rows"]) == ([], [["a", "b"]])


def test_ignores_tables_in_comments_and_scripts():
    page = "<!-- <table> --><Script>'<table>'</script ><tables><TABLE ID=x class='a b'></TABLE>"
    assert [(table["id"], table["classes"]) for table in extract_page_tables(page)] == [
        ("x", ["a", "b"])
    ]


def test_collects_headings_since_previous_table():
    page = (
        "<h2>One</h2><h2>Two <em>b</em></h2><table></table><table></table><h2>End</h2>"
    )
    assert [table["headings"] for table in extract_page_tables(page)] == [
        ["One", "Two b"],
        [],
    ]


def test_nested_table_rows_are_separate_from_outer_table():
    page = (
        "</table><table><tr><td>a<table><tr><td>inner</table>b<tr><td><h2>unclosed</h2>"
    )
    assert [table["rows"] for table in extract_page_tables(page)] == [
        [["ab"], ["unclosed"]],
        [["inner"]],
    ]


def test_extracts_first_link_with_href_per_cell():
    cell = """<a name=top>x</a><a title="a>b" href='/p?a=1&amp;b'> R&amp;D </a><a href=/q>q</a>"""
    [table] = extract_page_tables(f"<table><tr><th>#<tr><td>1<td>{cell}</table>")
    assert table["links"] == [(1, 2, "R&D", "/p?a=1&b")]


def test_malformed_markup_does_not_raise():
    rng = random.Random(4)
    fragments = """<table </table> <tr> <td <th> <a href= " ' > < <h2> <!-- &#x110000; &#9 x""".split()
    for _ in range(3000):
        extract_page_tables(" ".join(rng.choices(fragments, k=20)))
    [table] = extract_page_tables(f"<table><tr><td>&#{'9' * 5000};")
    assert len(table["rows"]) == 1


@pytest.mark.parametrize(
    "piece",
    ["<td ", "<a ", "<b x='", '<b x="', "<!--", "<script>", "<b", "<h2>", "<table>"],
)
def test_unclosed_markup_parses_in_linear_time(piece):
    start = time.process_time()
    extract_page_tables("<table><tr><td>" + piece * 100_000)
    assert time.process_time() - start < 5

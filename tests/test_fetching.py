"""Tests for HTTP fetching with a mocked network. All sites and failures are synthetic."""

import urllib.error
import urllib.request
import urllib.response
from email.message import Message
from http.client import IncompleteRead
from io import BytesIO

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.compare import as_tuples
from yearbook.plans.crawl import fetching
from yearbook.plans.crawl.extraction import all_history
from yearbook.plans.crawl.fetching import crawl_countries, fetch_pages
from yearbook.sources import feeds
from yearbook.sources.web import UrlFetcher, fetch_all

INDEX_HTML = """<table id=example2><tr><th>#<th>Country (or dependency)<th>Population (2024)
    <tr><td>1<td><a href=/arvia>Arvia</a><td>5 <tr><td>2<td><a href=/brem>Brem</a><td>7
    <tr><td>3<td><a href=.elsewhere.example/>Dulo</a><td>9</table>"""
COUNTRY_HTML = """<h2>Population of it (historical)</h2>
    <table class=table-list><tr><th>Year<th>Population<tr><td>2020<td>1,000</table>"""


@pytest.fixture
def answers(monkeypatch):
    """Mock ``urlopen`` and return the queue of status codes and exceptions it consumes in order."""
    response_queue = []

    def mock_urlopen(request, timeout):
        assert request.get_header("User-agent") == "yearbook"
        outcome = response_queue.pop(0)
        body = BytesIO(request.full_url.encode())
        if isinstance(outcome, Exception):
            raise outcome
        if outcome >= 400:
            raise urllib.error.HTTPError(
                request.full_url, outcome, "failed", Message(), body
            )
        return urllib.response.addinfourl(body, Message(), request.full_url, outcome)

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    return response_queue


def test_retries_transient_failures(answers):
    answers += [TimeoutError(), 503, 200]
    fetch = UrlFetcher(pause_seconds=0)
    assert fetch("https://atlas.example/côte") == (
        200,
        "https://atlas.example/c%C3%B4te",
    )


def test_retries_incomplete_read(answers):
    answers += [IncompleteRead(b"half"), 200]
    assert UrlFetcher(pause_seconds=0)("https://atlas.example")[0] == 200


def test_unknown_charset_falls_back_to_utf_8(monkeypatch):
    headers = Message()
    headers["Content-Type"] = "text/html; charset=utf8mb4"
    response = urllib.response.addinfourl(BytesIO("Orsé".encode()), headers, "", 200)
    monkeypatch.setattr(urllib.request, "urlopen", lambda *_, **__: response)
    assert UrlFetcher()("https://atlas.example") == (200, "Orsé")


def test_limits_partitions_per_host(table):
    urls = [
        f"https://{host}.example/{n}" for host in ("atlas", "ATLAS") for n in range(50)
    ]
    responses_df = fetch_all(table("url string", zip(urls)), lambda _: (200, ""))
    assert responses_df.select(spark_partition_id()).distinct().count() <= 2


def test_reports_persistent_failures(answers):
    answers += [404, 503, 503, 503, *[TimeoutError()] * 3]
    fetch = UrlFetcher(pause_seconds=0)
    assert [fetch("https://atlas.example")[0] for _ in range(2)] == [404, 503]
    with pytest.raises(TimeoutError):
        fetch("https://atlas.example")


def test_rejects_file_urls():
    with pytest.raises(ValueError, match="http"):
        UrlFetcher()("file:///notes.txt")


def test_writes_each_batch_before_fetching_the_next(table, tmp_path, monkeypatch):
    def count_stored_files(url):
        return 200, str(len(list(tmp_path.glob("*/part-*"))))

    monkeypatch.setattr(fetching, "SMALLEST_WAVE", 2)
    urls_df = table("url string", zip("abc"))
    responses_df = fetch_pages(
        urls_df, feeds.INDEX_PAGES, str(tmp_path), count_stored_files
    )
    assert as_tuples(responses_df.select("url")) == [("a",), ("b",), ("c",)]
    files_existed_df = responses_df.selectExpr("page_id", "html > 0")
    assert as_tuples(files_existed_df) == [(1, False), (2, False), (3, True)]


def test_recrawl_fetches_only_failed_urls(spark, table, tmp_path):
    def flaky_fetch(url):
        if url.endswith("brem"):
            raise ConnectionError("no answer")
        return 200, COUNTRY_HTML

    input_dir = str(tmp_path)
    urls_df = table("url string", [["https://atlas.example/list"]] * 2 + [[None]])
    assert (
        fetch_pages(
            urls_df, feeds.INDEX_PAGES, input_dir, lambda _: (200, INDEX_HTML)
        ).count()
        == 1
    )
    crawl_countries(spark, input_dir, flaky_fetch)
    crawl_countries(spark, input_dir, lambda _: (200, COUNTRY_HTML))
    responses_df = crawl_countries(spark, input_dir, flaky_fetch)
    assert as_tuples(responses_df.select("page_id")) == [(1,), (2,), (3,)]
    assert as_tuples(
        responses_df.selectExpr("page_id > 2", "url", "status", "error")
    ) == [
        (False, "https://atlas.example/arvia", 200, None),
        (False, "https://atlas.example/brem", None, "ConnectionError: no answer"),
        (True, "https://atlas.example/brem", 200, None),
    ]
    history_df = all_history(spark, input_dir).select("country", "year", "population")
    assert as_tuples(history_df) == [("Arvia", 2020, 1000), ("Brem", 2020, 1000)]

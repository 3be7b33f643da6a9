"""Tests that the crawl jobs match reference implementations built on Python's HTML parser."""

from collections import Counter, defaultdict

from tests.support import plain
from tests.support.compare import as_dicts, assert_same_rows
from yearbook.plans.crawl.extraction import (
    all_history,
    crawl_frontier,
    extract_population,
)
from yearbook.plans.crawl.history import country_history, resolve_history_headers
from yearbook.plans.crawl.index import country_index, extract_links, population_snapshot
from yearbook.plans.crawl.pages import extract_tables
from yearbook.sources import feeds
from yearbook.sources.store import Store


def test_extract_tables(spark, inputs):
    assert_same_rows(
        extract_tables(spark, inputs.dir), plain.expected_table_rows(inputs)
    )


def test_extract_links(spark, inputs):
    expected = [
        {"page_id": page_id, "name": name, "country_url": url}
        for (page_id, name), url in plain.links(inputs).items()
    ]
    assert_same_rows(extract_links(spark, inputs.dir), expected)


def test_country_index(spark, inputs):
    assert_same_rows(
        country_index(spark, inputs.dir), plain.expected_listed_countries(inputs)
    )


def test_snapshot_excludes_and_reports_pages_with_unparseable_totals(
    spark, inputs, tmp_path
):
    expected = plain.snapshot(inputs)
    assert_same_rows(population_snapshot(spark, inputs.dir, str(tmp_path)), expected)

    index_page_ids = {row["page_id"] for row in plain.expected_listed_countries(inputs)}
    problems_df = Store(spark, str(tmp_path)).current().read("problems")
    rejected = as_dicts(problems_df.filter("reason = 'unreadable_totals'"))
    assert {row["page_id"] for row in rejected} == index_page_ids - {
        row["page_id"] for row in expected
    }
    assert all(row["details"] for row in rejected)


def test_resolve_history_headers(spark, inputs):
    expected = [
        {
            "page_id": page_id,
            **{f"{role}_pos": position for role, position in role_positions.items()},
        }
        for page_id, role_positions in get_role_positions_by_page(inputs).items()
        if role_positions
    ]
    assert_same_rows(resolve_history_headers(spark, inputs.dir), expected)


def test_country_history_reports_missing_tables_and_columns(spark, inputs, tmp_path):
    history_df = country_history(spark, inputs.dir, str(tmp_path))
    assert_same_rows(history_df, plain.expected_country_history(inputs))

    expected = [
        {
            "page_id": page_id,
            "reason": "missing_columns" if role_positions else "no_history_table",
        }
        for page_id, role_positions in get_role_positions_by_page(inputs).items()
        if not role_positions or None in role_positions.values()
    ]
    problems_df = Store(spark, str(tmp_path)).current().read("problems")
    assert_same_rows(problems_df.select("page_id", "reason"), expected)


def test_all_history(spark, inputs):
    assert_same_rows(all_history(spark, inputs.dir), plain.expected_all_history(inputs))


def test_extraction_reports_outcome_for_every_listed_country(spark, inputs, tmp_path):
    responses = inputs.rows(feeds.COUNTRY_PAGES)
    outcomes = {None: ("no_link", 0)} | {
        row["url"]: ("fetch_failed", 0) for row in responses
    }
    for response in plain.get_latest_responses(responses):
        table = plain.find_history_table(response["html"])
        row_count = len(table.rows) if table else 0
        outcomes[response["url"]] = (
            "ok" if row_count else "empty_table" if table else "no_table",
            row_count,
        )
    expected = [
        {
            "index_page_id": row["page_id"],
            "index_pos": row["row_pos"],
            "country": row["country"],
            "country_url": row["country_url"],
            "outcome": outcome,
            "history_rows": row_count,
        }
        for row in plain.snapshot(inputs)
        for outcome, row_count in [outcomes.get(row["country_url"], ("not_fetched", 0))]
    ]
    assert_same_rows(extract_population(spark, inputs.dir, str(tmp_path)), expected)

    current_version = Store(spark, str(tmp_path)).current()
    assert_same_rows(current_version.read("snapshot"), plain.snapshot(inputs))
    assert_same_rows(
        current_version.read("history"), plain.expected_all_history(inputs)
    )


def test_frontier_lists_urls_without_successful_response(spark, inputs):
    responses = plain.sort_by_fetch_time(inputs.rows(feeds.COUNTRY_PAGES))
    attempts = Counter(row["url"] for row in responses)
    latest_by_url = defaultdict(dict, {row["url"]: row for row in responses})
    excluded_urls = {
        None,
        *(row["url"] for row in plain.filter_successful_responses(responses)),
    }
    expected = [
        {
            "country_url": url,
            "attempts": attempts[url],
            "last_status": latest_by_url[url].get("status"),
            "last_fetched_at": latest_by_url[url].get("fetched_at"),
        }
        for url in {row["country_url"] for row in plain.snapshot(inputs)}
        - excluded_urls
    ]
    assert_same_rows(crawl_frontier(spark, inputs.dir), expected)


def get_role_positions_by_page(inputs):
    pages = plain.get_latest_responses(inputs.rows(feeds.COUNTRY_PAGES))
    tables = {page["page_id"]: plain.find_history_table(page["html"]) for page in pages}
    return {
        page_id: table and plain.resolve_role_positions(table.headers)
        for page_id, table in tables.items()
    }

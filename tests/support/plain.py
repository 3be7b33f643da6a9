"""Row-by-row reference implementations of the page and download jobs, using stdlib parsers."""

from __future__ import annotations

import csv
import io
import math
import re
from dataclasses import dataclass, field
from decimal import Decimal
from html.parser import HTMLParser

from tests.support.inputs import Inputs
from yearbook.sources import feeds

METRIC_COLUMNS = [
    "population",
    "growth_rate",
    "urban_percent",
    "urban_population",
    "rural_population",
]


def number(text: str | None, to_remove: str = "") -> float | None:
    text = (text or "").replace(to_remove, "").strip()
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text, re.ASCII | re.IGNORECASE
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def integer(text: str | None, to_remove: str = "", bits: int = 32) -> int | None:
    if number(text, to_remove) is None:
        return None
    value = int(Decimal(text.replace(to_remove, "").strip()))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def name_key(name: str | None) -> str:
    return (name or "").strip().lower()


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


@dataclass
class Cell:
    is_header: bool
    raw: str = ""
    link: list[str] | None = None

    @property
    def text(self) -> str:
        return " ".join(self.raw.split())


@dataclass
class HtmlTable:
    attributes: dict
    headings_before: list[Cell]
    all_rows: list[list[Cell]] = field(default_factory=list)

    @property
    def headers(self) -> list[str]:
        first_row = self.all_rows[0] if self.all_rows else []
        return (
            [cell.text for cell in first_row]
            if all(cell.is_header for cell in first_row)
            else []
        )

    @property
    def rows(self) -> list[list[Cell]]:
        return self.all_rows[1:] if self.headers else self.all_rows


class PageParser(HTMLParser):
    def __init__(self, markup: str) -> None:
        super().__init__()
        self.tables: list[HtmlTable] = []
        self._headings: list[Cell] = []
        self._cell = None
        self._in_link = False
        self.feed(markup)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append(HtmlTable(dict(attrs), list(self._headings)))
        elif tag == "tr":
            self.tables[-1].all_rows.append([])
        elif tag in ("td", "th", "h2"):
            self._cell = Cell(is_header=tag == "th")
            (self._headings if tag == "h2" else self.tables[-1].all_rows[-1]).append(
                self._cell
            )
        elif tag == "br" and self._cell:
            self._cell.raw += " "
        elif (
            tag == "a" and self._cell and not self._cell.link and "href" in dict(attrs)
        ):
            self._cell.link, self._in_link = ["", dict(attrs)["href"]], True

    def handle_endtag(self, tag):
        if tag in ("td", "th", "h2"):
            self._cell = None
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data):
        if self._cell:
            self._cell.raw += data
            if self._in_link:
                self._cell.link[0] += data


def sort_by_fetch_time(responses: list[dict]) -> list[dict]:
    """Sort responses by ascending fetch time, breaking ties by ID (the first column)."""
    return sorted(
        responses, key=lambda row: (row["fetched_at"], next(iter(row.values())))
    )


def filter_successful_responses(responses: list[dict]) -> list[dict]:
    with_body = [
        row
        for row in sort_by_fetch_time(responses)
        if row.get("html", row.get("body")) is not None
    ]
    return [
        row for row in with_body if row["status"] is not None and row["status"] < 400
    ]


def get_latest_responses(responses: list[dict]) -> list[dict]:
    return list(
        {row["url"]: row for row in filter_successful_responses(responses)}.values()
    )


def expected_table_rows(inputs: Inputs) -> list[dict]:
    return [
        {
            "source": source.name,
            "page_id": response["page_id"],
            "table_pos": table_pos,
            "row_pos": row_pos,
            "table_id": table.attributes.get("id"),
            "headers": table.headers,
            "cells": [cell.text for cell in row],
        }
        for source in (feeds.INDEX_PAGES, feeds.COUNTRY_PAGES)
        for response in inputs.rows(source)
        for table_pos, table in enumerate(
            PageParser(response["html"] or "").tables, start=1
        )
        for row_pos, row in enumerate(table.rows, start=1)
    ]


def links(inputs: Inputs) -> dict[tuple[int, str], str]:
    urls = {}
    for response in get_latest_responses(inputs.rows(feeds.INDEX_PAGES)):
        tables = [
            t
            for t in PageParser(response["html"]).tables
            if t.attributes.get("id") == "example2"
        ]
        for row in tables[0].rows if tables else []:
            if len(row) > 1 and row[1].link:
                text, href = row[1].link
                urls[response["page_id"], text.strip()] = (
                    "https://atlas.example" + href.strip()
                )
    return urls


def expected_listed_countries(inputs: Inputs) -> list[dict]:
    header_by_column = {
        "country": "Country (or dependency)",
        "population_text": "Population (2024)",
        "change_text": "Yearly Change",
        "urban_text": "Urban Pop %",
    }
    urls, countries = links(inputs), []
    for response in get_latest_responses(inputs.rows(feeds.INDEX_PAGES)):
        tables = PageParser(response["html"]).tables
        tables = [
            t
            for t in tables
            if any("2024" in h and "Population" in h for h in t.headers)
        ]
        if not tables or header_by_column["country"] not in tables[0].headers:
            continue
        for row_pos, row in enumerate(tables[0].rows, start=1):
            cells = dict(
                reversed([(h, cell.text) for h, cell in zip(tables[0].headers, row)])
            )
            raw_values = {
                name: cells.get(header) or None
                for name, header in header_by_column.items()
            }
            url = urls.get((response["page_id"], raw_values["country"]))
            keys = {"page_id": response["page_id"], "row_pos": row_pos}
            countries.append({**keys, **raw_values, "country_url": url})
    return countries


def snapshot(inputs: Inputs) -> list[dict]:
    parsed_rows, rejected_page_ids = [], set()
    for row in expected_listed_countries(inputs):
        digits = (row["population_text"] or "").replace(",", "")
        if not re.fullmatch("[0-9]+", digits):
            rejected_page_ids.add(row["page_id"])
            continue
        urban_percent = number(row["urban_text"], "%")
        urban = (
            None if urban_percent is None else round(int(digits) * urban_percent / 100)
        )
        rural = None if urban_percent is None else int(digits) - urban
        metrics = [
            int(digits),
            number(row["change_text"], "%"),
            urban_percent,
            urban,
            rural,
        ]
        keys = {name: row[name] for name in ("page_id", "row_pos", "country")}
        parsed_rows.append(
            {
                **keys,
                **dict(zip(METRIC_COLUMNS, metrics)),
                "country_url": row["country_url"],
            }
        )
    valid_rows = [row for row in parsed_rows if row["page_id"] not in rejected_page_ids]
    return sorted(valid_rows, key=lambda row: (row["page_id"], row["row_pos"]))


def find_history_table(markup: str) -> HtmlTable | None:
    for table in PageParser(markup).tables:
        headings = [heading.text for heading in table.headings_before]
        has_history_heading = any(
            "Population of" in text and "historical" in text for text in headings
        )
        if (
            has_history_heading
            and "table-list" in table.attributes.get("class", "").split()
        ):
            return table
    return None


def resolve_role_positions(headers: list[str]) -> dict[str, int | None]:
    role_positions = dict.fromkeys(
        ["year", "population", "growth", "urban_percent", "urban_population"]
    )
    for position, header in enumerate(headers, start=1):
        keywords = set(
            re.findall("year|population|urban|world|change|%", header.lower())
        )
        matches = [
            "year" in keywords,
            keywords & {"population", "urban", "world"} == {"population"},
            keywords >= {"change", "%"},
            keywords >= {"urban", "%"},
            keywords & {"urban", "population", "%"} == {"urban", "population"},
        ]
        candidates = [
            role
            for role, matched in zip(role_positions, matches)
            if matched and role_positions[role] is None
        ]
        if candidates:
            role_positions[candidates[0]] = position
    return role_positions


def parse_page_history(response: dict) -> list[dict]:
    table = find_history_table(response["html"])
    rows = []
    for row_pos, cells in enumerate(table.rows if table else [], start=1):
        year, total, growth, urban_percent, urban = (
            cells[position - 1].text if position and position <= len(cells) else None
            for position in resolve_role_positions(table.headers).values()
        )
        total = integer(total, ",", bits=64)
        urban = integer(urban, ",", bits=64)
        rural = None if None in (total, urban) else total - urban
        metrics = [total, number(growth, "%"), number(urban_percent, "%"), urban, rural]
        keys = {
            "page_id": response["page_id"],
            "row_pos": row_pos,
            "url": response["url"],
        }
        rows.append(
            {**keys, "year": integer(year), **dict(zip(METRIC_COLUMNS, metrics))}
        )
    return rows


def expected_country_history(inputs: Inputs) -> list[dict]:
    pages = get_latest_responses(inputs.rows(feeds.COUNTRY_PAGES))
    return [row for response in pages for row in parse_page_history(response)]


def expected_all_history(inputs: Inputs) -> list[dict]:
    """Return the history rows of the countries in the snapshot, in index page order."""
    history_by_url = {
        r["url"]: parse_page_history(r)
        for r in get_latest_responses(inputs.rows(feeds.COUNTRY_PAGES))
    }
    return [
        {
            "index_page_id": index_row["page_id"],
            "index_pos": index_row["row_pos"],
            "row_pos": row["row_pos"],
            "country": index_row["country"],
            **{name: row[name] for name in ["year", *METRIC_COLUMNS]},
        }
        for index_row in snapshot(inputs)
        for row in history_by_url.get(index_row["country_url"], [])
    ]


def parse_csv_records(response: dict) -> list[list[str]]:
    buffer = io.StringIO(
        response["body"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
    )
    return [record for record in csv.reader(buffer) if record]


def expected_downloaded_indicators(inputs: Inputs) -> list[dict]:
    indicator_columns = (feeds.GDP_COLUMN, feeds.TEST_SCORE_COLUMN, feeds.LIFE_COLUMN)
    rows = []
    for response in get_latest_responses(inputs.rows(feeds.CSV_DOWNLOADS)):
        header, *records = parse_csv_records(response) or [[]]
        for record_no, record in enumerate(records, start=1):
            fields = dict(reversed(list(zip(header, record))))
            year = integer(fields.get("Year"))
            if len(record) != len(header) or year is None or "Entity" not in fields:
                continue
            rows += [
                {
                    "download_id": response["download_id"],
                    "record_no": record_no,
                    "indicator": name,
                    "entity": fields["Entity"] or None,
                    "code": fields.get("Code") or None,
                    "year": year,
                    "value": number(text),
                }
                for name, text in fields.items()
                if name in indicator_columns or name.startswith("number_deaths_")
            ]
    return rows

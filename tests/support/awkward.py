"""Generators for small edge-case tables. All names, values and malformed pages are synthetic."""

from __future__ import annotations

import csv
import html
import io
import math
import random

from tests.support.inputs import fetch_timestamp
from yearbook.domain import AGE_BANDS, RELIGIONS
from yearbook.operators.balance import SKEW_THRESHOLD_SETTING
from yearbook.sources import feeds
from yearbook.sources.feeds import Feed, Table

# Use a low skew threshold so small groups count as skewed, and a session time zone far from UTC.
EDGE_CASE_SETTINGS = {
    SKEW_THRESHOLD_SETTING: "12",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

ORIGIN = "https://atlas.example"
COUNTRIES = [
    "Arvia",
    "Arvla",
    "Côte d'Or",
    'Brem, "Free" State of',
    "Dulo & <Tesh>",
    "Back\\slash",
    "Two  Spaces",
    "Line\nBreak",
    "ÅLMARK",
    "🌍land",
    "Ｚed",
    "NA",
    "x" * 200,
    "y" * 201,
]
NEW_COUNTRIES = [f"Ténsia {number}" for number in range(20)]
CONTINENTS = ["asia", "Asia", "all", "z" * 201] + ["asia"] * 7
INVALID_NUMBERS = [
    None,
    "",
    " ",
    *"NA NaN inf -Infinity 1,204 12d <0.1 0x10 1e999 ٣".split(),
]
YEARS = [-5, 1985, 2000, 2009, 2010, 2011, 2012, 2013, 2014, 2015, 2016, 2020]


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    rng = random.Random(seed)

    def generate_numeric_text(low: float, high: float) -> str | None:
        value = round(rng.uniform(low, high), 1)
        formatted = rng.choice(
            [f"{value}", f"\t+{value}\xa0", f"{value:e}", f"{int(value)}.", "50"]
        )
        return rng.choice(INVALID_NUMBERS) if rng.random() < 0.15 else formatted

    def generate_rate(low: float, high: float) -> float | None:
        edge_value = rng.choice([None, math.nan, math.inf, 0.0, 50.0 * high])
        return edge_value if rng.random() < 0.08 else round(rng.uniform(low, high), 2)

    def generate_history() -> dict:
        return {
            "population": rng.choice([None, 0, 1000, 1000, 10**9, *range(990, 1010)]),
            "growth_rate": generate_rate(-2, 4),
            "urban_percent": generate_rate(0, 100),
            "urban_population": rng.choice(
                [None, 500, 500, 501, 2000, rng.randrange(900)]
            ),
        }

    def generate_conflict() -> dict:
        counts = [
            rng.choice([0, 0, 99, 100, 999, 1000, 5000]),
            0,
            rng.choice([0] * 9 + [None]),
        ]
        return dict(zip(feeds.CONFLICT_DEATH_COLUMNS, counts))

    def generate_religion() -> dict:
        cells = rng.choice(
            [["0"], ["0", None, "-3"], ["0", "7", "7.0", " 20", "NaN", "1,000", ""]]
        )
        return {column: rng.choice(cells) for column in RELIGIONS}

    def generate_physicians() -> dict:
        notes = [
            None,
            "",
            'a "b", c\r\nd',
            " padded\t",
            "ends in \\",
            "#1",
            "NA",
            "é" * 5000,
        ]
        return {"value": generate_numeric_text(0, 40), "footnote": rng.choice(notes)}

    measure_generators = {
        feeds.HISTORY: generate_history,
        feeds.GDP: lambda: {feeds.GDP_COLUMN: generate_numeric_text(-2000, 40_000)},
        feeds.EDUCATION: lambda: {
            feeds.TEST_SCORE_COLUMN: generate_numeric_text(300, 600)
        },
        feeds.LIFE: lambda: {feeds.LIFE_COLUMN: generate_numeric_text(40, 85)},
        feeds.PHYSICIANS: generate_physicians,
        feeds.CONFLICT: generate_conflict,
        feeds.RELIGION: generate_religion,
    }
    tables: dict[Table, list[dict]] = {}
    for position, (feed, generate_measures) in enumerate(measure_generators.items()):
        repeats = [0, 1, 1, 1, 2]
        keys = [
            (c, y) for c in COUNTRIES for y in YEARS for _ in range(rng.choice(repeats))
        ]
        keys += [("Arvia", YEARS[position // 2 + 3])] * 40
        tables[feed] = _generate_feed_rows(
            rng, feed, [(*key, generate_measures()) for key in keys]
        )

    mortality_records = []
    for country, district in [
        *((c, None) for c in COUNTRIES[:6]),
        ("Arvia", "N"),
        ("Arvia", ""),
    ]:
        for year in YEARS[2:8]:
            for sex in ["All", "Male", "Female", rng.choice(["all", "Unknown", None])]:
                deaths = {
                    band: rng.randrange(5) for band in [*AGE_BANDS, "Age_unknown", None]
                }
                deaths["Age_all"] = (
                    sum(deaths.values()) - deaths[None] + rng.choice([0, 0, 1])
                )
                for age, count in deaths.items():
                    dimensions = {
                        "district": district,
                        "sex": sex,
                        "age_group_code": age,
                    }
                    for _ in range(rng.choice([1, 1, 1, 2])):
                        count = None if rng.random() < 0.02 else count
                        row = {
                            **dimensions,
                            "deaths": count,
                            "death_rate": generate_rate(100, 900),
                        }
                        mortality_records.append((country, year, row))
    mortality = _generate_feed_rows(
        rng, feeds.MORTALITY, mortality_records, fault_rate=0.01
    )

    return tables | {
        feeds.MORTALITY: mortality + mortality[::7] + mortality[:1] * 30,
        feeds.CONTINENTS: [
            {"country": country.lower(), "continent": continent}
            for country, continent in zip(COUNTRIES, CONTINENTS)
        ],
        feeds.INDEX_PAGES: _generate_responses(
            rng, feeds.INDEX_PAGES, "list", 16, _generate_index_page
        ),
        feeds.COUNTRY_PAGES: _generate_responses(
            rng, feeds.COUNTRY_PAGES, "place", 24, _generate_country_page
        ),
        feeds.CSV_DOWNLOADS: _generate_responses(
            rng, feeds.CSV_DOWNLOADS, "file", 16, _generate_csv
        ),
    }


def _generate_feed_rows(
    rng: random.Random, feed: Feed, records: list, fault_rate: float = 0.06
) -> list[dict]:
    rng.shuffle(records)
    feed_rows = []
    for row_id, (country, year, measures) in enumerate(records, start=1):
        code = rng.choice([f"C{COUNTRIES.index(country)}"] * 4 + [None, "", " "])
        name = rng.choice([country] * 3 + [country.upper(), f"\t{country}\xa0"])
        if rng.random() < fault_rate:
            misspelled = [country + "s", country[2:], "Old " + country]
            name = rng.choice(
                [None, "", " \t", *([] if feed is feeds.HISTORY else misspelled)]
            )
        if rng.random() < fault_rate:
            year = None
        if feed is feeds.PHYSICIANS and year is not None:
            year = rng.choice(
                [f"{year}"] * 4 + [f" {year}.5", f"{year}-{year + 2}", "", "3e10"]
            )
        keys = {
            "row_id": 3 * row_id,
            feed.name_column: name,
            "code": code,
            feed.year_column: year,
        }
        feed_rows.append(
            {**keys, **measures, "fetched_at": fetch_timestamp(18 * rng.randrange(30))}
        )
    return feed_rows


def _generate_responses(
    rng: random.Random, table: Table, url_path: str, num_urls: int, render
) -> list[dict]:
    id_column, *_, text_column = table.columns
    url_ids = [n for n in range(num_urls) for _ in range(rng.choice([1, 1, 2, 3]))] + [
        0
    ] * 25
    rng.shuffle(url_ids)
    return [
        {
            id_column: 5 * position,
            "url": f"{ORIGIN}/{url_path}/{url_id}/?a=1&b=2",
            "fetched_at": fetch_timestamp(rng.randrange(12) / 4),
            "status": rng.choice([200] * 9 + [399, 400, 503, None]),
            text_column: None if rng.random() < 0.08 else render(rng),
        }
        for position, url_id in enumerate(url_ids, start=1)
    ]


def _render_table(
    rng: random.Random, attributes: str, headers: list[str], rows: list[list[str]]
) -> str:
    table, tr, th, td = rng.choice(
        [("table", "tr", "th", "td"), ("TABLE", "TR", "Th", "TD")]
    )
    cell_attributes = rng.choice(["", " align=right", ' title="a > b"', " title=it's"])
    cells = [
        "".join(f"<{td}{cell_attributes}>{cell}</{td}>" for cell in row) for row in rows
    ]
    lines = [f"<{tr}>{row}</{tr}>" for row in cells]
    head = (
        f"<{tr}>"
        + "".join(f"<{th}>{header}</{th} >" for header in headers)
        + f"</{tr}>"
    )
    head = rng.choice([head, f"<thead>{head}</thead>"]) if headers else ""
    return (
        f"<{table} {attributes}>{head}<tbody>"
        + "\n".join(lines)
        + f"</tbody></{table}>"
    )


def _render_page(*fragments: str) -> str:
    hidden_table = (
        '<table id="example2" class="table-list"><tr><td>1999</td></tr></table>'
    )
    return f"<html><SCRIPT>s = '{hidden_table}'</SCRIPT><!-- {hidden_table} -->{''.join(fragments)}&copy;</html>"


def _generate_index_page(rng: random.Random) -> str:
    rows = []
    for position in range(rng.choice([0, 8, 12, 12])):
        name = html.escape(rng.choice([*COUNTRIES, *NEW_COUNTRIES, ""]))
        href = f"/place/{rng.randrange(27)}/?a=1&amp;b=2"
        cell = rng.choice(
            [f'<a href="{href}">{name}</a>'] * 5
            + [
                f"<a name=top></a><A data-href=no HREF=' {href} '><b>{name}</b></A>",
                f'<a href="{href}">{name}</a><sup>1</sup>',
                name,
            ]
        )
        population = rng.choice(
            ["5", "7", "1,450,935,791", "&#49;,000"] * 30 + ["N.A.", "-5"]
        )
        row = [
            str(position),
            cell,
            population,
            rng.choice(["0.89 %", "&minus;1 %", ""]),
            "50&percnt;",
        ]
        rows.append(row[: rng.choice([5] * 5 + [3, 4])])
    headers = [
        "#",
        rng.choice(["Country (or dependency)"] * 9 + ["Place"]),
        rng.choice(
            ["Population<br>(2024)"] * 9 + ["Population (2023)", "Population in 2024"]
        ),
        "Yearly\n Change",
        " Urban&nbsp;Pop % ",
    ]
    attributes = rng.choice(
        ['id="example2"'] * 5 + ["class=x ID=example2", 'data-id="example2"']
    )
    unrelated_table = _render_table(
        rng, 'id=""', ["Population", "2024"], [["1", "R&D &amp;lt; &#x1F30D; &#146;"]]
    )
    return _render_page(unrelated_table, _render_table(rng, attributes, headers, rows))


def _generate_country_page(rng: random.Random) -> str:
    cell_generators = {
        "Year": lambda year: rng.choice([f"{year}"] * 9 + [f"{year}*", f"{year}.9"]),
        "Population": lambda _: rng.choice(
            ["<b>1,000</b>", "1,000", "2e3", "N.A.", "7.9"]
        ),
        "Yearly %<br/>Change": lambda _: rng.choice(["0.5 %", "-1%", "&minus;2 %"]),
        "URBAN Pop %": lambda _: rng.choice(["40.5&nbsp;%", ""]),
        "Urban  Population": lambda _: rng.choice(
            ["400", "9,007,199,254,740,993", "1 < 2"]
        ),
        "World Population": lambda _: "8,000,000,000",
    }
    headers = list(cell_generators)
    if rng.random() < 0.3:
        headers = rng.sample(headers, 5)
    years = rng.choice([[], *[rng.sample(YEARS, 8) + [2010]] * 9])
    rows = [
        [cell_generators[h](year) for h in headers][: rng.choice([6] * 9 + [1])]
        for year in years
    ]
    heading = rng.choice(
        ["Population of <em>It</em> (historical)"] * 8
        + ["Population\nof It, historical", "population of It (historical)"]
    )
    class_attribute = rng.choice(
        ['class="table table-list"'] * 8 + ["CLASS=table-list", 'class="table"']
    )
    return _render_page(
        "<h2>Population of It (outlook)</h2>",
        _render_table(
            rng, 'class="table-list"', ["Year", "Population"], [["2050", "1"]]
        ),
        f"<H2 id=h>{heading}</H2><h2>Key</h2>",
        _render_table(rng, 'class="table-list-key"', [], [["a"], ["b", ""]]),
        _render_table(
            rng, class_attribute, headers if rng.random() < 0.95 else [], rows
        ),
    )


def _generate_csv(rng: random.Random) -> str:
    if rng.random() < 0.12:
        return rng.choice(["", "\n\r\n", "<html>Not found</html>", "Entity,Year"])
    header = [
        "Entity",
        rng.choice(["Code", "Note"]),
        rng.choice(["Year"] * 9 + ["year"]),
    ]
    header += rng.choice(
        [[feeds.GDP_COLUMN]] * 3
        + [
            [feeds.GDP_COLUMN, feeds.LIFE_COLUMN, feeds.GDP_COLUMN],
            feeds.CONFLICT_DEATH_COLUMNS,
        ]
    )
    rng.shuffle(header)
    choices = {
        "Entity": [*COUNTRIES, " ARVIA ", "Newland", "Two\r\nLines", ""],
        "Code": ["", "C1"],
        "Year": [*map(str, YEARS), "2010.7", "n/a", ""],
    }
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for _ in range(25):
        record = [
            rng.choice(choices.get(name, ["1.5", " 2e3", "1,204", ""]))
            for name in header
        ]
        writer.writerow(rng.choice([record] * 12 + [record[:-1], [*record, ""], []]))
    body = rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
    return rng.choice([body, body.rstrip("\r\n")])

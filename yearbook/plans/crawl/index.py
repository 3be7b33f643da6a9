"""Extract the listed countries, their links and their current population from the index pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    max_by,
    size,
    struct,
    transform,
    when,
)

from yearbook.catalog import job
from yearbook.functions.measures import safe_subtract, percent_to_count
from yearbook.functions.numbers import parse_head_count, parse_percent
from yearbook.functions.tables import (
    position_of,
    find_table_by_header,
    find_table_by_id,
)
from yearbook.functions.text import absolute_url, empty_to_null
from yearbook.operators.integrity import list_violations
from yearbook.plans.crawl.pages import parse_current_pages
from yearbook.plans.crawl.site import Site
from yearbook.sources import feeds
from yearbook.sources.scratch import materialize
from yearbook.sources.store import Store


def read_index(responses: DataFrame) -> DataFrame:
    """Parse the current index pages into one row each and materialize the result for reuse.

    ``links`` and ``listing`` hold the rows of the link table and the population table
    respectively, and are null for a page without that table.
    """
    site = Site.of(responses.sparkSession)
    pages = parse_current_pages(responses).withColumns(
        {
            "link_table": find_table_by_id("tables", site.link_table_id),
            "population_table": find_table_by_header(
                "tables", site.population_header_words
            ),
        }
    )
    links = _parse_links(col("link_table"), site).alias("links")
    listing = _parse_listing(col("population_table"), site).alias("listing")
    return materialize(pages.select("page_id", "url", links, listing))


def extract_country_links(index: DataFrame) -> DataFrame:
    """Return the ``country_url`` per page and link ``name``, keeping the last of any duplicates."""
    links = index.select("page_id", inline("links"))
    return links.groupBy("page_id", "name").agg(
        max_by("url", "row_pos").alias("country_url")
    )


def extract_listed_countries(index: DataFrame) -> DataFrame:
    """Return population table rows as strings, left-joined to links on page and exact name."""
    exploded = index.selectExpr("page_id", "posexplode(listing) AS (row_index, cells)")
    field_names = exploded.schema["cells"].dataType.names
    rows = exploded.select(
        "page_id",
        expr("row_index + 1 AS row_pos"),
        *[empty_to_null(f"cells.{name}").alias(name) for name in field_names],
    )
    links = (
        extract_country_links(index).withColumnRenamed("name", "country").hint("merge")
    )
    return rows.join(links, ["page_id", "country"], "left").select(
        *rows.columns, "country_url"
    )


def build_snapshot(index: DataFrame) -> DataFrame:
    """Parse the `extract_listed_countries` rows and derive the urban count from its percentage.

    A single unparseable total suggests misaligned columns, so its whole page is rejected.
    """
    valid_pages = index.filter(size(_unparseable_totals()) == 0)
    typed = extract_listed_countries(valid_pages).withColumns(
        {
            "population": parse_head_count("population_text"),
            "growth_rate": parse_percent("change_text"),
            "urban_percent": parse_percent("urban_text"),
        }
    )
    typed = typed.withColumn(
        "urban_population", percent_to_count("population", "urban_percent")
    )
    return typed.select(
        "page_id",
        "row_pos",
        "country",
        "population",
        "growth_rate",
        "urban_percent",
        "urban_population",
        safe_subtract("population", "urban_population").alias("rural_population"),
        "country_url",
    )


def find_index_errors(index: DataFrame) -> DataFrame:
    """Return index pages that lack a table or were rejected, with a ``reason`` and ``details``."""
    error_conditions = {
        "no_link_table": isnull("links"),
        "no_population_table": isnull("listing"),
        "unreadable_totals": size("totals") > 0,
    }
    return list_violations(
        index.withColumn("totals", _unparseable_totals()), error_conditions
    ).selectExpr(
        "page_id",
        "url",
        "rule AS reason",
        "IF(rule = 'unreadable_totals', totals, NULL) details",
    )


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the population snapshot from the stored index pages."""
    return build_snapshot(read_index(feeds.INDEX_PAGES.read(spark, data_dir)))


@job
def extract_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract each listed country's page URL; write page errors to ``problems``."""
    return extract_country_links(_read_index_and_report_errors(spark, data_dir, output))


@job
def country_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the population table rows with their links; write page errors to ``problems``."""
    return extract_listed_countries(
        _read_index_and_report_errors(spark, data_dir, output)
    )


@job
def population_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return current total, urban and rural population; write page errors to ``problems``."""
    return build_snapshot(_read_index_and_report_errors(spark, data_dir, output))


def _read_index_and_report_errors(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    index = read_index(feeds.INDEX_PAGES.read(spark, data_dir))
    Store(spark, output).publish({"problems": find_index_errors(index)})
    return index


def _parse_links(table: Column, site: Site) -> Column:
    def to_link_struct(link: Column) -> Column:
        url = absolute_url(site.origin, link["href"]).alias("url")
        return struct(link["row_pos"].alias("row_pos"), link["text"].alias("name"), url)

    country_links = F.filter(
        table["links"], lambda link: link["cell_pos"] == site.link_cell
    )
    return transform(country_links, to_link_struct)


def _parse_listing(table: Column, site: Site) -> Column:
    positions = {
        name: position_of(table["headers"], h) for name, h in site.index_headers.items()
    }

    def to_row_struct(cells: Column) -> Column:
        return struct(
            *[get(cells, pos - 1).alias(name) for name, pos in positions.items()]
        )

    return when(
        isnotnull(positions["country"]), transform(table["rows"], to_row_struct)
    )


def _unparseable_totals() -> Column:
    totals = col("listing.population_text")
    return F.filter(totals, lambda total: isnull(parse_head_count(total)))

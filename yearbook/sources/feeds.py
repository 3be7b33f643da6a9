"""Input table definitions. Each is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yearbook.domain import RELIGIONS
from yearbook.errors import require_columns
from yearbook.functions.numbers import to_int
from yearbook.functions.text import is_blank, normalize_key
from yearbook.session import map_concurrently
from yearbook.sources import filesystem

# Measure column names as defined by the upstream publishers.
GDP_COLUMN = "ny_gdp_pcap_pp_kd"
TEST_SCORE_COLUMN = "harmonized_test_scores"
LIFE_COLUMN = "life_expectancy_0__sex_total__age_0"
CONFLICT_DEATH_COLUMNS = [
    "number_deaths_civilians__conflict_type_all",
    "number_deaths_unknown__conflict_type_all",
    "number_deaths_combatants__conflict_type_all",
]


@dataclass(frozen=True, eq=False)
class Table:
    """An input table's name and schema."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read with the stored schema; an explicit schema would mask missing columns as nulls."""
        return spark.read.parquet(self.path(data_dir))

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the table has any data files, ignoring leftovers from failed writes."""
        path = self.path(data_dir)
        return (
            filesystem.is_file(spark, path)
            or filesystem.count_data_files(spark, path) > 0
        )

    def last_id(self, spark: SparkSession, data_dir: str) -> int:
        """Return the maximum ID (first column), or 0 if none. New IDs start after this value."""
        if not self.exists(spark, data_dir):
            return 0
        return (
            self.read(spark, data_dir).agg(F.max(next(iter(self.columns)))).first()[0]
            or 0
        )

    def append(self, df: DataFrame, data_dir: str) -> None:
        """Append rows to the table. Its path must be a directory or not yet exist."""
        df.write.parquet(self.path(data_dir), mode="append")


@dataclass(frozen=True, eq=False)
class Feed(Table):
    """A table of country-year records in which later rows supersede earlier ones."""

    name_column: str
    year_column: str = "year"

    def country(self) -> Column:
        """Return the country name normalized as a join key; null becomes an empty string."""
        return normalize_key(self.name_column, null_as="")

    def has_country(self) -> Column:
        """Return a filter condition for rows whose country name is neither null nor blank."""
        return ~is_blank(self.name_column)

    def year(self) -> Column:
        """Return the year as an integer column; null if missing or unparseable."""
        is_string = self.columns[self.year_column] == "string"
        return to_int(self.year_column) if is_string else col(self.year_column)

    def checked(self, raw_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return ``raw_df`` after validating that the ID, name, year and extra columns exist."""
        required_cols = ["row_id", self.name_column, self.year_column, *extra_cols]
        return require_columns(raw_df, required_cols, self.name)


def _response_table(name: str, id_column: str, text_column: str) -> Table:
    columns = {"url": "string", "fetched_at": "timestamp", "status": "int"}
    return Table(name, {id_column: "bigint", **columns, text_column: "string"})


def _feed_schema(**columns: str) -> dict[str, str]:
    return {"row_id": "bigint", **columns, "fetched_at": "timestamp"}


def _indicator_feed(name: str, measures: Mapping[str, str]) -> Feed:
    return Feed(
        name,
        _feed_schema(entity="string", code="string", year="int", **measures),
        "entity",
    )


INDEX_PAGES = _response_table("index_pages", "page_id", "html")
COUNTRY_PAGES = _response_table("country_pages", "page_id", "html")
CSV_DOWNLOADS = _response_table("csv_downloads", "download_id", "body")
CONTINENTS = Table("continent_lookup", {"country": "string", "continent": "string"})

HISTORY = Feed(
    "history_archive",
    _feed_schema(
        country="string",
        year="int",
        population="bigint",
        growth_rate="double",
        urban_percent="double",
        urban_population="bigint",
    ),
    name_column="country",
)
GDP = _indicator_feed("gdp_source", {GDP_COLUMN: "string"})
EDUCATION = _indicator_feed("education_source", {TEST_SCORE_COLUMN: "string"})
LIFE = _indicator_feed("life_source", {LIFE_COLUMN: "string"})
CONFLICT = _indicator_feed(
    "conflict_source", dict.fromkeys(CONFLICT_DEATH_COLUMNS, "bigint")
)
MORTALITY = Feed(
    "mortality_source",
    _feed_schema(
        country_name="string",
        code="string",
        district="string",
        year="int",
        sex="string",
        age_group_code="string",
        deaths="bigint",
        death_rate="double",
    ),
    name_column="country_name",
)
PHYSICIANS = Feed(
    "physician_source",
    _feed_schema(
        location="string",
        code="string",
        period="string",
        value="string",
        footnote="string",
    ),
    name_column="location",
    year_column="period",
)
RELIGION = Feed(
    "religion_source",
    _feed_schema(
        year="int", state="string", code="string", **dict.fromkeys(RELIGIONS, "string")
    ),
    name_column="state",
)

SOURCES = (GDP, EDUCATION, LIFE, MORTALITY, PHYSICIANS, CONFLICT, RELIGION)
FEEDS = (HISTORY, *SOURCES)
STAR_INPUTS = (*FEEDS, CONTINENTS)
TABLES = (INDEX_PAGES, COUNTRY_PAGES, CSV_DOWNLOADS, *STAR_INPUTS)


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    """Read multiple input tables, listing and opening their files concurrently."""
    tables = list(tables)
    return dict(
        zip(tables, map_concurrently(spark, lambda t: t.read(spark, data_dir), tables))
    )

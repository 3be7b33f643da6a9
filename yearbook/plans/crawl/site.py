"""URL and page layout configuration for the population site."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from yearbook.functions.tables import ColumnRole

ORIGIN_SETTING = "spark.yearbook.site.origin"
EDITION_SETTING = "spark.yearbook.site.edition"

# Column roles of a history table. Each header is matched against them in this order.
HISTORY_ROLES = (
    ColumnRole("year", holds=("year",)),
    ColumnRole("population", holds=("population",), lacks=("urban", "world")),
    ColumnRole("growth", holds=("change", "%")),
    ColumnRole("urban_percent", holds=("urban", "%")),
    ColumnRole("urban_population", holds=("urban", "population"), lacks=("%",)),
)
HISTORY_HEADING_WORDS = ("Population of", "historical")
HISTORY_TABLE_CLASS = "table-list"


@dataclass(frozen=True)
class Site:
    """The site's origin URL and index page layout for one yearly edition."""

    origin: str = "https://atlas.example"
    edition: int = 2024
    link_table_id: str = "example2"
    link_cell: int = 2

    @classmethod
    def of(cls, spark: SparkSession) -> Site:
        """Create a `Site` from the Spark session configuration."""
        return cls(
            origin=spark.conf.get(ORIGIN_SETTING, cls.origin),
            edition=int(spark.conf.get(EDITION_SETTING, str(cls.edition))),
        )

    @property
    def population_header_words(self) -> tuple[str, str]:
        """Keywords that identify the population table when they appear in the same header."""
        return str(self.edition), "Population"

    @property
    def index_headers(self) -> dict[str, str]:
        """Mapping from column name to its exact header in the population table."""
        return {
            "country": "Country (or dependency)",
            "population_text": f"Population ({self.edition})",
            "change_text": "Yearly Change",
            "urban_text": "Urban Pop %",
        }

"""Religious composition by continent and changes in each country's dominant religion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, transform

from yearbook.catalog import job
from yearbook.domain import COUNTRY_YEAR, RELIGION_FAMILY_TOTALS, RELIGION_CLASSES
from yearbook.functions.measures import percent_of
from yearbook.operators.relational import array_of
from yearbook.operators.series import with_lagged_columns
from yearbook.plans.intake.current import (
    read_current,
    read_largest_religion,
    with_continent,
)
from yearbook.plans.intake.religion import adherents, classify_religion
from yearbook.sources import feeds


def class_shares(family_totals: DataFrame) -> DataFrame:
    """Aggregate adherent counts and shares by year, ``continent`` and religion class.

    The ``totals`` array holds a country-year's count for each of the `RELIGION_FAMILY_TOTALS`.
    """
    classes = lit([RELIGION_CLASSES[family] for family in RELIGION_FAMILY_TOTALS])
    class_totals = (
        family_totals.selectExpr(
            "year", "continent", "posexplode(totals) AS (family, total)"
        )
        .groupBy("year", "continent", get(classes, "family").alias("religion_class"))
        .agg(F.sum("total").alias("adherents"))
    )
    continent_total = F.sum("adherents").over(Window.partitionBy("year", "continent"))
    return class_totals.withColumn(
        "share_percent", percent_of("adherents", continent_total)
    )


def find_dominant_class_changes(largest_religions: DataFrame) -> DataFrame:
    """Find years in which a country's dominant religion class differs from its prior observation.

    Rows without a positive adherent count cannot identify a dominant religion and are skipped.
    """
    classified = largest_religions.filter("adherents > 0").withColumn(
        "class", classify_religion("religion")
    )
    changes = with_lagged_columns(classified, "country", "class").filter(
        "class != previous_class"
    )
    return changes.selectExpr(
        *COUNTRY_YEAR, "class AS religion_class", "previous_year", "previous_class"
    )


@job
def religion_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each religion class's adherent count and share per continent and year.

    Only family totals are summed, since including their branches would double-count adherents.
    """
    totals = transform(array_of(RELIGION_FAMILY_TOTALS, "string"), adherents).alias(
        "totals"
    )
    family_totals = read_current(spark, data_dir, feeds.RELIGION, totals)
    return class_shares(
        with_continent(family_totals, feeds.CONTINENTS.read(spark, data_dir))
    )


@job
def dominant_religion_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a country's dominant religion class changed."""
    return find_dominant_class_changes(read_largest_religion(spark, data_dir))

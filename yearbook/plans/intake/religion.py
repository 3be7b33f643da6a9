"""Parse the wide table of adherent counts and find the dominant religion per country-year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    transform,
    try_element_at,
    when,
)

from yearbook.catalog import job
from yearbook.domain import RELIGION_CLASSES, RELIGIONS
from yearbook.functions import ColumnOrName
from yearbook.functions.numbers import to_number
from yearbook.operators.balance import add_group_aggregate
from yearbook.operators.relational import array_of, group_argmax, unpivot_counts
from yearbook.sources import feeds
from yearbook.sources.literals import literal_map


def adherents(cell: Column) -> Column:
    """Parse an adherent count, treating null or unparseable values as 0."""
    # Most countries have no adherents of most religions, so skip parsing for the common "0" case.
    return coalesce(when(cell != "0", to_number(cell)), lit(0.0))


def get_religion_columns(wide_df: DataFrame) -> list[str]:
    """Return the religion columns in schema order, which defines their ordinals and breaks ties."""
    validated = feeds.RELIGION.checked(wide_df, *RELIGIONS)
    return [column for column in validated.columns if column in RELIGION_CLASSES]


def religion_name_at(wide_df: DataFrame, ordinal: ColumnOrName) -> Column:
    """Return the name of the religion column at the given 1-based ordinal."""
    return try_element_at(lit(get_religion_columns(wide_df)), ordinal)


def classify_religion(religion_col: str) -> Column:
    """Map a column of religion names to their religion classes."""
    return literal_map(RELIGION_CLASSES, "string", "string")[col(religion_col)]


def with_largest_count(wide_df: DataFrame) -> DataFrame:
    """Add each row's maximum count as ``adherents`` and its column position as ``ordinal``.

    Ties go to the first column. Family totals are compared alongside their branches, so a branch is
    selected only if it makes up the whole family. Rows have few distinct strings, so values are
    deduplicated before parsing.
    """
    with_cells = wide_df.withColumn(
        "cells", array_of(get_religion_columns(wide_df), "string", null_as="'0'")
    )
    with_distinct = with_cells.withColumn("texts", array_distinct("cells"))
    return with_distinct.withColumn("counts", transform("texts", adherents)).selectExpr(
        "* EXCEPT (cells, texts, counts)",
        "array_max(counts) AS adherents",
        "int(array_position(cells, texts[int(array_position(counts, adherents)) - 1])) AS ordinal",
    )


def religion_winners(raw: DataFrame) -> DataFrame:
    """Return the ``dominant_religion`` for each ``state`` (not normalized) and ``year``.

    For duplicate keys, the largest single count across all rows is used. Each row is reduced to its
    own maximum first to avoid shuffling the 35 count columns.
    """
    row_maxima = with_largest_count(raw).filter(
        "state IS NOT NULL AND year IS NOT NULL"
    )
    return row_maxima.groupBy("state", "year").agg(_dominant_religion(raw))


def unpivot_religion(raw: DataFrame) -> DataFrame:
    """Unpivot to one row per input row and religion.

    Each row includes the religion's class and the country-year's dominant religion.
    """
    religions = get_religion_columns(raw)
    row_maxima = with_largest_count(raw)
    with_dominant = add_group_aggregate(
        row_maxima, ["state", "year"], _dominant_religion(raw), ["row_id"]
    )
    classes = lit([RELIGION_CLASSES[religion] for religion in religions])
    id_columns = ["row_id", "state", "year", "dominant_religion"]
    return unpivot_counts(with_dominant, id_columns, religions, read=adherents).select(
        "row_id",
        col("name").alias("religion"),
        "state",
        "year",
        col("value").alias("adherents"),
        try_element_at(classes, "ordinal").alias("religion_class"),
        "dominant_religion",
    )


@job
def dominant_religion(spark: SparkSession, data_dir: str) -> DataFrame:
    """List adherent counts by religion, along with each country-year's dominant religion."""
    return unpivot_religion(feeds.RELIGION.read(spark, data_dir))


def _dominant_religion(raw: DataFrame) -> Column:
    dominant_ordinal = group_argmax("ordinal", value="adherents", order="ordinal")
    return religion_name_at(raw, dominant_ordinal).alias("dominant_religion")

"""Star schema definition: one fact table with time, place and religion dimensions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from yearbook.operators.star import Dimension, star_join
from yearbook.sources.table_spec import TableSpec

MAX_NAME_LENGTH = 200
MAX_LEVEL_LENGTH = 50

MEASURES = {
    "population": "bigint",
    "urban_population": "bigint",
    "rural_population": "bigint",
    "growth_rate": "double",
    "life_expectancy": "double",
    "mortality_rate": "double",
    "gdp_per_capita": "double",
    "education_score": "double",
    "physician_density": "double",
}

DIM_TIME = TableSpec(
    "dim_time",
    {"time_id": "int", "year": "int", "decade": "int"},
    primary_key=["time_id"],
)
DIM_PLACE = TableSpec(
    "dim_place",
    {"place_id": "int", "country": "string", "continent": "string"},
    primary_key=["place_id"],
    max_lengths={"country": MAX_NAME_LENGTH, "continent": MAX_NAME_LENGTH},
)
DIM_RELIGION = TableSpec(
    "dim_religion",
    {"religion_id": "int", "religion": "string", "religion_class": "string"},
    primary_key=["religion_id"],
    max_lengths={"religion": MAX_NAME_LENGTH, "religion_class": MAX_NAME_LENGTH},
)
FACT = TableSpec(
    "fact_population",
    {
        "time_id": "int",
        "place_id": "int",
        "religion_id": "int",
        "conflict_level": "string",
        **MEASURES,
    },
    primary_key=["time_id", "place_id", "religion_id", "conflict_level"],
    max_lengths={"conflict_level": MAX_LEVEL_LENGTH},
    foreign_keys={
        "time_id": "dim_time",
        "place_id": "dim_place",
        "religion_id": "dim_religion",
    },
)

DIMENSIONS = (DIM_TIME, DIM_PLACE, DIM_RELIGION)
# Load order: each table comes after the tables its foreign keys reference.
TABLES = (*DIMENSIONS, FACT)


class Warehouse(NamedTuple):
    """DataFrames for the four warehouse tables, in `TABLES` order."""

    dim_time: DataFrame
    dim_place: DataFrame
    dim_religion: DataFrame
    fact_population: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return self._asdict()

    def facts(self, *specs: TableSpec) -> DataFrame:
        """Join the fact table to the given dimensions, or to all three by default."""
        dimensions = [
            as_dimension(spec, self.by_name()[spec.name])
            for spec in specs or DIMENSIONS
        ]
        attribute_cols = [
            column for dim_df, _, _ in dimensions for column in dim_df.columns[1:]
        ]
        return star_join(self.fact_population, dimensions).select(
            *FACT.columns, *attribute_cols
        )


def as_dimension(spec: TableSpec, dim_df: DataFrame) -> Dimension:
    """Wrap a dimension table for joins; its first two columns are the surrogate and natural key."""
    surrogate_key, natural_key, *_ = spec.columns
    return Dimension(dim_df, surrogate_key, natural_key)

"""Expose the warehouse tables as SQL views for analysts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from yearbook.functions import quoted
from yearbook.plans.warehouse.schema import TABLES, Warehouse
from yearbook.session import session_settings
from yearbook.sources import filesystem
from yearbook.sources.store import Store, Version

log = logging.getLogger(__name__)

# Portuguese table and column aliases, used by analysts' existing queries.
PORTUGUESE_NAMES = {
    "dim_time": "Dim_Tempo",
    "dim_place": "Dim_Local",
    "dim_religion": "Dim_Religiao",
    "fact_population": "Fato_Populacao",
}
PORTUGUESE_COLUMNS = {
    "dim_time": {"time_id": "ID_Tempo", "year": "Ano", "decade": "Decada"},
    "dim_place": {"place_id": "ID_Local", "country": "Pais", "continent": "Continente"},
    "dim_religion": {
        "religion_id": "ID_Religiao",
        "religion": "Nome_Religiao",
        "religion_class": "Classificacao",
    },
    "fact_population": {
        "time_id": "Chave_Tempo",
        "place_id": "Chave_Local",
        "religion_id": "Chave_Religiao",
        "conflict_level": "Em_Conflito",
        "population": "Populacao_Total",
        "urban_population": "Populacao_Urbana",
        "rural_population": "Populacao_Rural",
        "growth_rate": "Taxa_Crescimento",
        "life_expectancy": "Expectativa_Vida",
        "mortality_rate": "Taxa_Mortalidade",
        "gdp_per_capita": "PIB_Per_Capita",
        "education_score": "Acesso_Educacao",
        "physician_density": "Medicos_Por_Habitante",
    },
}

_REGISTRY_FOLDER = "_registered"
_ANSI_QUOTING_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a SQL query against the four tables, using their English or Portuguese names.

    Double quotes delimit identifiers, as in ANSI SQL. The temp views remain for the session.
    """
    spark = warehouse.fact_population.sparkSession
    for name, df in warehouse.by_name().items():
        df.createOrReplaceTempView(name)
        portuguese_df = df.withColumnsRenamed(PORTUGUESE_COLUMNS[name])
        portuguese_df.createOrReplaceTempView(PORTUGUESE_NAMES[name])
    with session_settings(spark, _ANSI_QUOTING_SETTINGS):
        return spark.sql(query)


def register_views(store: Store, database: str) -> None:
    """Expose a stored warehouse to other sessions as persistent views in a catalog database.

    Views are created under both the English and Portuguese names. The database is recorded in the
    store so that each subsequent load repoints the views to its own tables.
    """
    _create_views(store.current(), database)
    if database not in _list_registered_databases(store):
        filesystem.create_text(
            store.spark, f"{store.root}/{_REGISTRY_FOLDER}/{database}", ""
        )


def refresh_views(store: Store) -> None:
    """Repoint the registered views to the current version."""
    for database in _list_registered_databases(store):
        if store.spark.catalog.databaseExists(quoted(database)):
            _create_views(store.current(), database)
        else:
            log.warning(
                "this catalog lacks %s, so its views keep the earlier load", database
            )


def _list_registered_databases(store: Store) -> list[str]:
    return filesystem.list_matching_names(
        store.spark, f"{store.root}/{_REGISTRY_FOLDER}", "*"
    )


def _create_views(version: Version, database: str) -> None:
    for spec in TABLES:
        query = f"SELECT {', '.join(spec.columns)} FROM parquet.{quoted(version.path(spec.name))}"
        if not version.row_counts[spec.name]:
            # An empty table may have no Parquet file to infer the schema from.
            typed_nulls = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in spec.columns.items()
            )
            query = f"SELECT {', '.join(typed_nulls)} LIMIT 0"
        portuguese_cols = [
            PORTUGUESE_COLUMNS[spec.name][column] for column in spec.columns
        ]
        for name, columns in (
            (spec.name, spec.columns),
            (PORTUGUESE_NAMES[spec.name], portuguese_cols),
        ):
            view = f"{quoted(database)}.{name} ({', '.join(columns)})"
            version.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

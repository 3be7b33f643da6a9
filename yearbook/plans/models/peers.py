"""Cluster countries into peer groups by GDP per capita and life expectancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from yearbook.catalog import job
from yearbook.operators.clustering import refine_clusters
from yearbook.operators.ordering import add_global_row_number
from yearbook.plans.intake.current import read_gdp_and_life_expectancy

NUM_PEER_GROUPS = 5
FEATURES = {"mean_log_gdp": "wealth", "mean_life_expectancy": "health"}


def cluster_peer_groups(
    gdp_life: DataFrame, num_clusters: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Cluster countries on their standardized mean log GDP and mean life expectancy.

    Clusters are initialized as equal-sized buckets ordered by GDP. Cluster 1 is the poorest.
    """
    countries = (
        gdp_life.filter("gdp_per_capita > 0")
        .groupBy("country")
        .agg(
            expr("avg(ln(gdp_per_capita)) AS mean_log_gdp"),
            expr("avg(life_expectancy) AS mean_life_expectancy"),
        )
    )
    ranked = add_global_row_number(countries, ["mean_log_gdp", "country"], "rank")
    stats_exprs = [
        f"IF(min({c}) < max({c}), (avg({c}), stddev_pop({c})), NULL)" for c in FEATURES
    ]
    num_countries, *feature_stats = ranked.selectExpr("count(*)", *stats_exprs).first()
    standardized = ranked.withColumns(
        {
            feature: (col(column) - stats[0]) / stats[1] if stats else lit(0.0)
            for (column, feature), stats in zip(FEATURES.items(), feature_stats)
        }
    )
    initial_cluster = expr(
        f"int({num_clusters} * (rank - 1) DIV {max(num_countries, 1)})"
    )
    cluster = refine_clusters(
        standardized, list(FEATURES.values()), start=initial_cluster
    )
    return standardized.select("country", *FEATURES, cluster.alias("cluster"))


@job
def cluster_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into five peer groups with similar GDP and life expectancy."""
    return cluster_peer_groups(read_gdp_and_life_expectancy(spark, data_dir))

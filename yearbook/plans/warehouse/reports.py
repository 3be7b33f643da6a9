"""Build and publish all profiling and analytical reports for a loaded warehouse.

The jobs with the same names each recompute their result from the raw feeds. After a load, this
module is the cheaper way to produce all reports because it reads only the four stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from yearbook.operators.outliers import BoxPlot
from yearbook.operators.profiling import correlation_matrix
from yearbook.plans.warehouse import profile, questions
from yearbook.plans.warehouse.schema import (
    DIM_PLACE,
    DIM_RELIGION,
    DIM_TIME,
    MEASURES,
    Warehouse,
)
from yearbook.plans.warehouse.views import run_sql
from yearbook.sources.store import Store, Version


def build_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return all report DataFrames, keyed by report name."""
    facts_df = warehouse.fact_population
    join_facts = warehouse.facts
    return {
        "profile_warehouse": profile.column_profiles(warehouse),
        "value_counts": profile.category_counts(
            warehouse.dim_place, warehouse.dim_religion, facts_df
        ),
        "correlation_matrix": correlation_matrix(facts_df, list(MEASURES)),
        "histograms": profile.fact_histograms(join_facts(DIM_TIME)),
        "density_curves": profile.fact_densities(facts_df),
        "growth_box_stats": BoxPlot(
            facts_df, ["conflict_level"], "growth_rate"
        ).stats(),
        "column_outliers": profile.column_box_plots(facts_df).outliers(),
        "indicators_by_religion": questions.means_by_religion(join_facts(DIM_RELIGION)),
        "urbanization_trend": questions.urban_rate_by_year(
            join_facts(DIM_TIME, DIM_RELIGION)
        ),
        "conflict_impact": questions.means_by_conflict_level(facts_df),
        "mortality_by_region_religion": questions.mortality_by_continent(
            join_facts(DIM_PLACE, DIM_RELIGION)
        ),
        "wealth_and_health": run_sql(warehouse, questions.GDP_AND_HEALTH_QUERY),
    }


def publish_reports(warehouse: Warehouse, root_store: Store) -> Version:
    """Replace the tables in the ``reports`` subdirectory with the output of `build_reports`."""
    return root_store.child("reports").publish(build_reports(warehouse))

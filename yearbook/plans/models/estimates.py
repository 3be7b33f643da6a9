"""Imputation and prediction models, each evaluated on a holdout set."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    expr,
    isnotnull,
    lead,
    lit,
    ln,
    when,
)

from yearbook.catalog import job
from yearbook.domain import COUNTRY_YEAR, HIGH_CONFLICT_DEATHS, MEDIUM_CONFLICT_DEATHS
from yearbook.functions.measures import clamp, bucketize
from yearbook.operators.ordering import Distribution
from yearbook.operators.regression import add_smoothed_rate, fit_linear
from yearbook.operators.series import year_window, join_as_of
from yearbook.plans.intake import current
from yearbook.sources.scratch import materialize
from yearbook.sources.store import Store

log = logging.getLogger(__name__)

HOLDOUT_YEAR_STEP = 5
# Density is measured per 10,000 people, so it cannot exceed 10,000.
MAX_PHYSICIAN_DENSITY = 10_000.0

LAST_TRAINING_YEAR = 2014
RECENT_YEARS = 3
DEATH_BANDS = (1, MEDIUM_CONFLICT_DEATHS, HIGH_CONFLICT_DEATHS)
GDP_BANDS = (3_000, 10_000, 30_000)


def predict_physician_density(gdp_life: DataFrame, densities: DataFrame) -> DataFrame:
    """Return a ``predicted`` physician density for each country-year with GDP and life expectancy.

    Density grows multiplicatively with wealth, so log density is regressed on a quadratic in log
    GDP and life expectancy plus a linear time trend. Features are scaled to roughly unit magnitude
    and clamped to plausible ranges so that outliers cannot dominate the fit. Every fifth year is
    held out as the 'test' split.
    """
    observed = densities.withColumnRenamed("physician_density", "observed").hint(
        "merge"
    )
    split_sql = f"""CASE
        WHEN observed IS NULL THEN 'missing'
        WHEN year % {HOLDOUT_YEAR_STEP} = 0 THEN 'test'
        ELSE 'train'
    END"""
    examples = gdp_life.filter("gdp_per_capita > 0").join(
        observed, COUNTRY_YEAR, "left"
    )
    examples = materialize(
        examples.select(
            *COUNTRY_YEAR,
            "observed",
            expr(split_sql).alias("split"),
            clamp(ln("gdp_per_capita") - math.log(10_000), -6.0, 6.0).alias("wealth"),
            clamp(expr("(life_expectancy - 70) / 10"), -7.0, 5.0).alias("health"),
            clamp(expr("year / 10 - 200"), -10.0, 10.0).alias("era"),
        )
    )
    terms = [
        "wealth",
        "health",
        "era",
        "wealth * wealth",
        "wealth * health",
        "health * health",
    ]
    fitted = fit_linear(
        examples.filter("split = 'train'"), terms, "log1p(greatest(observed, 0))"
    )
    predicted = when(
        isnotnull(fitted), clamp(expm1(fitted), 0.0, MAX_PHYSICIAN_DENSITY)
    )
    return examples.select(
        *COUNTRY_YEAR, "observed", "split", predicted.alias("predicted")
    )


def evaluate_physician_model(predictions: DataFrame) -> DataFrame:
    """Compute the test mean absolute error of the model and of a training-median baseline."""
    train = predictions.filter("split = 'train'")
    median = (
        Distribution(train, ["split"], "observed")
        .quantiles({"median": 0.5})
        .select("median")
    )
    test = predictions.filter("split = 'test'").withColumn("baseline", median.scalar())
    return test.selectExpr(
        "count(*) AS test_rows",
        "avg(abs(predicted - observed)) AS model_error",
        "avg(abs(baseline - observed)) AS baseline_error",
    )


def predict_conflict_risk(deaths: DataFrame, gdp: DataFrame) -> DataFrame:
    """Predict the ``probability`` of medium or high conflict in the following year.

    Each country-year with a known death count is scored with the smoothed positive rate of training
    rows that share its death bucket, number of recent violent years and last reported GDP bucket.
    Features use no data after the row's own year, which avoids leakage.
    """
    deaths_with_gdp = join_as_of(deaths.dropna(), "country", {"economy": gdp.dropna()})
    is_violent = expr(f"int(total_deaths >= {MEDIUM_CONFLICT_DEATHS})")
    has_next_year = lead("year").over(year_window("country")) - 1 == col("year")
    lookback_window = year_window("country").rowsBetween(
        -RECENT_YEARS, Window.currentRow - 1
    )
    split_sql = f"""CASE
        WHEN label IS NULL THEN 'unlabelled'
        WHEN year <= {LAST_TRAINING_YEAR} THEN 'train'
        ELSE 'test'
    END"""
    features = {
        "toll": bucketize("total_deaths", DEATH_BANDS, range(4)),
        "violent_years": coalesce(F.sum(is_violent).over(lookback_window), lit(0)),
        "wealth": bucketize(
            "economy.gdp_per_capita", GDP_BANDS, range(4), null_label=-1
        ),
    }
    label = when(has_next_year, lead(is_violent).over(year_window("country")))
    examples = deaths_with_gdp.withColumns({"label": label, **features}).select(
        *COUNTRY_YEAR, "label", *features
    )
    examples = materialize(examples.withColumn("split", expr(split_sql)))
    train = examples.filter("split = 'train'")
    scored = add_smoothed_rate(examples, train, list(features), "label", "probability")
    return scored.select(*COUNTRY_YEAR, "label", "split", "probability")


def evaluate_conflict_model(predictions: DataFrame) -> DataFrame:
    """Compute the test mean squared error of the model and of a training-mean baseline."""
    train_mean = predictions.filter("split = 'train'").agg(avg("label"))
    test = predictions.filter("split = 'test'").withColumn(
        "baseline", train_mean.scalar()
    )
    return test.selectExpr(
        "count(*) AS test_rows",
        "avg(pow(probability - label, 2)) AS model_error",
        "avg(pow(baseline - label, 2)) AS baseline_error",
    )


@job
def impute_physician_density(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute physician density from GDP and life expectancy, and publish the test ``errors``."""
    predictions = predict_physician_density(
        current.read_gdp_and_life_expectancy(spark, data_dir),
        current.read_physician_density(spark, data_dir),
    )
    _report_metrics(evaluate_physician_model(predictions), Store(spark, output))
    return predictions


@job
def predict_conflict_next_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the risk of medium or high conflict next year, and publish the test ``errors``."""
    predictions = predict_conflict_risk(
        current.read_conflict_deaths(spark, data_dir), current.read_gdp(spark, data_dir)
    )
    _report_metrics(evaluate_conflict_model(predictions), Store(spark, output))
    return predictions


def _report_metrics(metrics: DataFrame, store: Store) -> None:
    published = store.publish({"errors": metrics}).read("errors")
    if log.isEnabledFor(logging.INFO):
        log.info("held-out accuracy: %s", published.first().asDict())

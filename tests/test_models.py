"""Tests that check model fits against NumPy and predictions against held-out rows."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support.compare import as_tuples, assert_same_rows
from yearbook.plans.intake import current
from yearbook.plans.models import estimates, peers, trends
from yearbook.sources import feeds
from yearbook.sources.store import Store


def wealth_and_health(inputs):
    gdp_life_pdf = (
        inputs.stated("current_wealth_and_health")
        .to_pandas()
        .query("gdp_per_capita > 0")
    )
    return gdp_life_pdf.assign(log_gdp=np.log(gdp_life_pdf.gdp_per_capita))


def test_regression_matches_numpy_least_squares(spark, inputs):
    gdp_life_pdf = wealth_and_health(inputs)
    continents = {
        row["country"]: row["continent"] for row in inputs.rows(feeds.CONTINENTS)
    }
    expected = []
    for continent, group in gdp_life_pdf.groupby(
        gdp_life_pdf.country.map(continents).fillna("desconhecido")
    ):
        design_matrix = np.column_stack(
            [np.ones(len(group)), group.log_gdp, group.year - 2000]
        )
        coefficients, residuals, rank, _ = np.linalg.lstsq(
            design_matrix, group.life_expectancy
        )
        fit = [None] * 4
        if rank == 3:
            fit = [
                *coefficients,
                1 - residuals.sum() / (group.life_expectancy.var(ddof=0) * len(group)),
            ]
        expected.append((continent, len(group), *map(pytest.approx, fit)))
    assert as_tuples(trends.life_expectancy_regression(spark, inputs.dir)) == expected


def test_rank_deficient_fit_is_null(table):
    rows = [("collinear", 2.0**n, 2000 + n, 60.0 + n * n) for n in range(5)]
    rows += [("flat", 2.0 ** (n * n), 2000 + n, 70.0) for n in range(5)]
    rows += [("one year", 2.0**n, 2000, 60.0 + n) for n in range(5)]
    gdp_life_df = table(
        "continent string, gdp_per_capita double, year int, life_expectancy double",
        rows,
    )
    assert as_tuples(trends.fit_life_expectancy(gdp_life_df)) == [
        ("collinear", 5, None, None, None, None),
        ("flat", 5, 70, 0, 0, None),
        ("one year", 5, None, None, None, None),
    ]


def test_fixed_effects_match_ten_iterations_of_alternating_means(spark, inputs):
    life_pdf = inputs.stated("current_life_expectancy").to_pandas().dropna()
    year_effects = dict.fromkeys(life_pdf.year, 0.0)
    for _ in range(10):
        country_effects = (
            (life_pdf.life_expectancy - life_pdf.year.map(year_effects))
            .groupby(life_pdf.country)
            .mean()
        )
        year_effects = (
            (life_pdf.life_expectancy - life_pdf.country.map(country_effects))
            .groupby(life_pdf.year)
            .mean()
        )
    expected = [
        {
            "kind": kind,
            "member": str(member),
            "observations": count,
            "effect": fitted[member],
        }
        for kind, fitted in (
            ("country", country_effects),
            ("year", year_effects.mask(year_effects.abs() <= 1e-6, 0)),
        )
        for member, count in life_pdf[kind].value_counts().items()
    ]
    assert_same_rows(trends.life_country_year_effects(spark, inputs.dir), expected)


def test_backtest_matches_weighted_fit_with_recent_years_held_out(spark, inputs):
    history_pdf = inputs.stated("current_history").to_pandas().query("population > 0")
    expected = []
    for country, group in history_pdf.sort_values("year").groupby("country"):
        latest = group.iloc[-1]
        train = group[group.year <= latest.year - 5]
        if len(train) > 1:
            year_offset = train.year - latest.year
            _, intercept = np.polyfit(
                year_offset,
                np.log(train.population),
                1,
                w=np.sqrt(2 ** (year_offset / 5)),
            )
            forecasts = np.array([np.exp(intercept), train.population.iloc[-1]])
            errors = [
                pytest.approx(e, 1e-6, 1e-6)
                for e in 100 * (forecasts / latest.population - 1)
            ]
            expected.append((country, latest.year, latest.population, *errors))
    assert as_tuples(trends.backtest_population_forecast(spark, inputs.dir)) == expected


def test_clusters_converge_are_ordered_by_gdp_and_beat_quantile_baseline(spark, inputs):
    clusters_pdf = (
        peers.cluster_countries(spark, inputs.dir)
        .toPandas()
        .set_index("country")
        .sort_index()
    )
    means = (
        wealth_and_health(inputs)
        .groupby("country")[["log_gdp", "life_expectancy"]]
        .mean()
    )
    np.testing.assert_allclose(clusters_pdf[list(peers.FEATURES)], means)
    standardized = (means - means.mean()) / means.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((standardized - standardized.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = standardized.groupby(clusters_pdf.cluster).mean()
    assert list(centroids.sort_values("log_gdp").index) == [1, 2, 3, 4, 5]
    distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) + 1 == clusters_pdf.cluster).mean() >= 0.98
    gdp_quintiles = 5 * (means.log_gdp.rank(method="first") - 1) // len(means)
    assert (
        compute_inertia(clusters_pdf.cluster) <= compute_inertia(gdp_quintiles) + 1e-9
    )


def test_clusters_do_not_depend_on_partitioning(spark, given, many_tasks):
    gdp_life_df = current.read_gdp_and_life_expectancy(spark, given.dir)
    first_df, second_df = (
        peers.cluster_peer_groups(gdp_life_df.repartition(n)) for n in (1, 7)
    )
    assert_same_rows(first_df, second_df)


@pytest.mark.parametrize(
    ("job", "examples", "estimate", "highest"),
    [
        (estimates.impute_physician_density, "physician_examples", "predicted", 10_000),
        (estimates.predict_conflict_next_year, "conflict_examples", "probability", 1),
    ],
)
def test_every_example_gets_a_prediction_in_range(
    spark, inputs, job, examples, estimate, highest
):
    actual = job(spark, inputs.dir).toArrow()
    assert_same_rows(actual.drop_columns(estimate), inputs.stated(examples))
    assert all(0 <= value <= highest for value in actual[estimate].to_pylist())


def test_physician_predictions_beat_median_baseline(spark, given, tmp_path):
    result_pdf = estimates.impute_physician_density(
        spark, given.dir, str(tmp_path)
    ).toPandas()
    train, test = (result_pdf[result_pdf.split == split] for split in ("train", "test"))
    predictions = test.predicted, train.observed.median()
    errors = [(test.observed - prediction).abs().mean() for prediction in predictions]
    assert errors[0] <= 0.7 * errors[1]
    metrics = Store(spark, str(tmp_path)).current().read("errors").first()
    assert tuple(metrics) == pytest.approx((len(test), *errors))


def test_conflict_predictions_beat_base_rate(spark, given, tmp_path):
    result_pdf = estimates.predict_conflict_next_year(
        spark, given.dir, str(tmp_path)
    ).toPandas()
    train, test = (result_pdf[result_pdf.split == split] for split in ("train", "test"))
    predictions = test.probability, train.label.mean()
    brier_scores = [
        ((test.label - prediction) ** 2).mean() for prediction in predictions
    ]
    assert brier_scores[0] <= 0.8 * brier_scores[1]
    metrics = Store(spark, str(tmp_path)).current().read("errors").first()
    assert tuple(metrics) == pytest.approx((len(test), *brier_scores))


def test_held_out_densities_do_not_leak_into_predictions(spark, awkward):
    gdp_life_df = current.read_gdp_and_life_expectancy(spark, awkward.dir)
    density_df = current.read_physician_density(spark, awkward.dir)
    perturbed_df = density_df.withColumn(
        "physician_density", expr("physician_density * IF(year % 5 = 0, 9, 1)")
    )
    first_df, second_df = (
        estimates.predict_physician_density(gdp_life_df, df)
        for df in (density_df, perturbed_df)
    )
    assert as_tuples(first_df.drop("observed")) == as_tuples(second_df.drop("observed"))


def test_future_years_do_not_leak_into_conflict_risk(spark, awkward):
    def predict_2015_risks(predicate):
        deaths_df = current.read_conflict_deaths(spark, awkward.dir).where(predicate)
        risks_df = estimates.predict_conflict_risk(
            deaths_df, current.read_gdp(spark, awkward.dir).where(predicate)
        )
        return as_tuples(risks_df.where("year = 2015").select("country", "probability"))

    assert predict_2015_risks("true") == predict_2015_risks("year <= 2015") != []

"""Tests for summary statistics, using inputs small enough to verify by hand."""

import pytest

from tests.support.compare import as_tuples
from yearbook.operators import profiling
from yearbook.operators.outliers import BoxPlot


@pytest.fixture
def values(table):
    rows = [(1, 5, None), (2, 5, None), (3, None, None), (10, 5, None)]
    wide_df = table("spread int, constant int, absent int", rows)
    return profiling.unpivot_numeric(wide_df, wide_df.columns)


def test_summary_interpolates_quartiles(values):
    assert as_tuples(profiling.describe_numeric(values, ["column_name"])) == [
        ("constant", 5, 0, 5, 5, 5, 5, 5),
        ("spread", 4, pytest.approx(4.082483), 1, 1.75, 2.5, 4.75, 10),
    ]


def test_std_dev_is_numerically_stable_for_large_close_values(table):
    df = table(
        "team int, value double", [(1, 1e15 + n) for n in (1, 2, 3)] + [(2, 7.0)]
    )
    summary_df = profiling.describe_numeric(
        df.selectExpr("*", "1 AS row_count"), ["team"]
    )
    assert as_tuples(summary_df.select("team", "std_dev")) == [(1, 1.0), (2, None)]


def test_histogram_includes_empty_bins_and_widens_range_of_constant_column(values):
    assert as_tuples(
        profiling.histogram(values, {"spread": 3, "constant": 2, "absent": 4})
    ) == [
        ("constant", 1, 4.5, 5, 0),
        ("constant", 2, 5, 5.5, 3),
        ("spread", 1, 1, 4, 3),
        ("spread", 2, 4, 7, 0),
        ("spread", 3, 7, 10, 1),
    ]


def test_density_curve_skips_constant_columns(values):
    curve_df = profiling.density_curve(values, {"spread": 3, "constant": 2}, points=4)
    assert as_tuples(curve_df.drop("height")) == [
        ("spread", n + 1, 1 + 3 * n) for n in range(4)
    ]


def test_whiskers_end_at_most_extreme_values_within_fences(values):
    box_plot = BoxPlot(values, ["column_name"], "value")
    assert as_tuples(box_plot.stats()) == [
        ("constant", 3, 5, 5, 5, 5, 5, 0),
        ("spread", 4, 1.75, 2.5, 4.75, 1, 3, 1),
    ]
    assert as_tuples(box_plot.outliers()) == [("spread", 1, 10, 1, -2.75, 9.25)]


def test_correlation_excludes_nulls_pairwise(table):
    df = table("x int, y int, z int", [(1, 2, 4), (2, None, 4), (3, 5, 4), (7, 6, 4)])
    correlations_df = profiling.correlation_matrix(df, df.columns).filter(
        "measure_a = 'x'"
    )
    assert as_tuples(correlations_df) == [
        ("x", "x", 4, 1),
        ("x", "y", 3, pytest.approx(0.891042)),
        ("x", "z", 4, None),
    ]

"""Unit tests for column expressions. The malformed input strings are synthetic."""

import csv
import io
import math
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tests.support import plain
from yearbook.domain import conflict_level
from yearbook.functions import measures, numbers, text
from yearbook.functions.tables import resolve_columns
from yearbook.plans.crawl.site import HISTORY_ROLES


@pytest.fixture
def evaluate(table):
    """Return a helper that applies a column function to a list of values, preserving order."""

    def run(column_func, values, data_type="string"):
        df = table(f"position int, value {data_type}", enumerate(values))
        return [
            row[1]
            for row in sorted(df.select("position", column_func("value")).collect())
        ]

    return run


def test_to_number_accepts_padding_sign_and_exponent(evaluate):
    cases = {" 12.5 ": 12.5, "\xa0+5\t": 5, "1e3": 1000, "3.": 3, "-.5": -0.5}
    assert evaluate(numbers.to_number, cases) == list(cases.values())


def test_to_number_returns_null_for_invalid_input(evaluate):
    invalid = [
        None,
        "",
        " ",
        "\x011",
        *"NaN inf 1,204 12d 1f 0x1p3 1e999 . e5 ٣ −1 <0.1".split(),
    ]
    assert evaluate(numbers.to_number, invalid) == [None] * len(invalid)


def test_numeric_parsing_matches_reference_on_random_strings(evaluate):
    rng = random.Random(1)
    strings = [
        "".join(rng.choices("0129.+-e \xa0d", k=rng.randrange(7))) for _ in range(3000)
    ]
    assert evaluate(numbers.to_number, strings) == [plain.number(s) for s in strings]
    assert evaluate(numbers.to_int, strings) == [plain.integer(s) for s in strings]


def test_to_int_truncates_toward_zero_and_returns_null_on_overflow(evaluate):
    cases = {"2019.5": 2019, "-2.7": -2, "2147483647.9": 2**31 - 1, "2147483648": None}
    assert evaluate(numbers.to_int, cases) == list(cases.values())


@pytest.mark.parametrize("bad", [None, "N.A."])
@pytest.mark.parametrize(
    "parse",
    [
        numbers.to_int_strict,
        lambda value: numbers.parse_grouped_int(value, strict=True),
    ],
)
def test_strict_parsing_raises_on_null_and_invalid_input(evaluate, parse, bad):
    assert evaluate(parse, ["2.7"]) == [2]
    with pytest.raises(SparkRuntimeException, match="not an integer"):
        evaluate(parse, [bad])


def test_parses_integers_with_thousands_separators(evaluate):
    strings = ["1,450,935,791", "9,007,199,254,740,993", "-1,000.9", "N.A.", "9" * 20]
    exact_values = [1450935791, 2**53 + 1]
    assert evaluate(numbers.parse_grouped_int, strings) == [
        *exact_values,
        -1000,
        None,
        None,
    ]
    assert evaluate(numbers.parse_head_count, strings) == [
        *exact_values,
        None,
        None,
        None,
    ]


def test_parse_percent_does_not_convert_to_fraction(evaluate):
    cases = {"0.89 %": 0.89, "-0.23%": -0.23, "n.a.": None, "%": None}
    assert evaluate(numbers.parse_percent, cases) == list(cases.values())


def test_finite_replaces_nan_and_infinity_with_null(evaluate):
    values = [-1.5, 1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.finite, values, "double") == [
        -1.5,
        1e308,
        None,
        None,
        None,
        None,
    ]


def test_normalize_key_only_trims_and_lowercases(evaluate):
    names = ["\tCôte  d'Or\xa0", "Arvia　", " ÅLMARK", "Bremà", "A", " \n", ""]
    assert evaluate(text.normalize_key, [*names, None]) == [
        *map(plain.name_key, names),
        None,
    ]
    assert evaluate(text.is_blank, [*names, None]) == [False] * 5 + [True, True, None]


def test_percent_to_count_rounds_half_to_even(evaluate):
    def halve(total):
        return measures.percent_to_count(total, lit(50.0))

    assert evaluate(halve, [5, 7, None], "bigint") == [2, 4, None]


def test_conflict_level_boundaries_and_null_death_count(evaluate):
    cases = {99: "Baixo", 100: "Médio", 999: "Médio", 1000: "Alto", None: "Alto"}
    assert evaluate(conflict_level, cases, "bigint") == list(cases.values())


def test_bucketize_requires_one_more_label_than_bounds():
    with pytest.raises(ValueError, match="need 3 labels"):
        measures.bucketize("value", [1, 2], ["low", "high"])


def test_decades_are_floored(evaluate):
    assert evaluate(measures.decade, [1959, 1960, -5], "int") == [1950, 1960, -10]


def test_resolve_columns_assigns_roles_left_to_right(evaluate):
    rng = random.Random(2)
    words = ["Year", "Population", "URBAN", "World", "Change", "%"]
    header_rows = [["Yearly % Change", "Year"], []] + [
        [" ".join(rng.sample(words, rng.randrange(4))) for _ in range(6)]
        for _ in range(300)
    ]
    actual = evaluate(
        lambda h: resolve_columns(h, HISTORY_ROLES), header_rows, "array<string>"
    )
    assert (actual[0].year, actual[0].growth) == (1, None)
    assert [roles.asDict() for roles in actual] == [
        plain.resolve_role_positions(h) for h in header_rows
    ]

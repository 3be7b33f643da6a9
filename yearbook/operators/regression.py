"""Small deterministic models fitted with a single aggregation over the training data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from yearbook.functions.measures import deterministic_sum


def fit_linear(train_df: DataFrame, features: Sequence[str], target: str) -> Column:
    """Fit a least-squares model with an intercept and return the prediction of ``target``.

    ``features`` and ``target`` are SQL expressions. Their values must be of modest magnitude
    because their products are summed exactly. Collinear features are tolerated. The prediction is
    null if there are no training rows.
    """
    terms = ["1D", *features, target]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = train_df.agg(
        *[deterministic_sum(expr(f"({terms[a]}) * ({terms[b]})")) for a, b in pairs]
    )
    gram = np.zeros((len(terms), len(terms)))
    for (a, b), total in zip(pairs, sums.first()):
        gram[a, b] = gram[b, a] = total or 0.0
    if not gram[0, 0]:
        return lit(None).cast("double")
    coefficients = np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=1e-9)[0]
    return expr(
        " + ".join(
            f"({coef!r}D) * ({term})"
            for coef, term in zip(coefficients.tolist(), terms)
        )
    )


def add_smoothed_rate(
    df: DataFrame,
    train_df: DataFrame,
    bucket_cols: Sequence[str],
    label_col: str,
    output_col: str,
    prior_rows: float = 20.0,
) -> DataFrame:
    """Add ``output_col``, the smoothed positive rate of ``label_col`` in matching training rows.

    ``bucket_cols`` are non-null, low-cardinality columns, most predictive first. Starting from the
    global rate, each level is shrunk toward the previous estimate with a prior weight of
    ``prior_rows``, so rare and unseen combinations back off to coarser ones.
    """
    counts = train_df.groupBy(*bucket_cols).agg(
        expr("count(*) AS _rows"), F.sum(label_col).alias("_hits")
    )
    global_rate = counts.selectExpr("coalesce(sum(_hits) / sum(_rows), 0.5D)").scalar()
    df = df.withColumn(output_col, global_rate)
    for depth in range(1, len(bucket_cols) + 1):
        keys = list(bucket_cols[:depth])
        level_counts = counts.groupBy(*keys).agg(
            *[F.sum(c).alias(c) for c in ("_rows", "_hits")]
        )
        smoothed_sql = f"coalesce((_hits + {prior_rows}D * {output_col}) / (_rows + {prior_rows}D), {output_col})"
        df = df.join(broadcast(level_counts), keys, "left").withColumn(
            output_col, expr(smoothed_sql)
        )
        df = df.drop("_rows", "_hits")
    return df

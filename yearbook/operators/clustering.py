"""Repeatable k-means from a given first grouping.

MLlib's k-means picks its first centres at random, in a way that depends on how the rows are
partitioned. Starting from a grouping gives the same clusters on any cluster, and never worse ones
than that grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, count_if, expr, lit

from yearbook.functions.measures import deterministic_sum


def refine_clusters(
    points: DataFrame, features: Sequence[str], start: Column, tolerance: float = 0.01
) -> Column:
    """An expression for each point's cluster, numbered from 1 by the mean of the first feature.

    Lloyd's steps improve the few groups of ``start`` until no more than the share ``tolerance`` of
    the points is nearer to another cluster's mean than to its own. Each step is one aggregation
    over ``points``, which should be materialized, and yields one row per cluster.
    """
    grouping = start
    means, _ = _compute_centroids(points, features, grouping, grouping)
    while len(means) > 1:
        regrouped = _nearest_centroid(features, means)
        new_means, moved = _compute_centroids(points, features, regrouped, grouping)
        if moved <= tolerance:
            break
        grouping, means = regrouped, new_means
    in_order = lit(sorted(means, key=lambda label: (means[label], label))).cast(
        "array<int>"
    )
    return array_position(in_order, grouping).cast("int")


def _compute_centroids(
    points: DataFrame, features: Sequence[str], grouping: Column, earlier: Column
) -> tuple[dict[int, list[float]], float]:
    """The clusters' means, and the share of the points whose cluster is not the ``earlier`` one."""
    clusters = points.groupBy(grouping.alias("_label")).agg(
        expr("count(*) AS _size"),
        count_if(grouping != earlier).alias("_moved"),
        *[deterministic_sum(feature).alias(feature) for feature in features],
    )
    rows = clusters.collect()
    means = {
        row["_label"]: [row[feature] / row["_size"] for feature in features]
        for row in rows
    }
    return means, sum(row["_moved"] for row in rows) / max(
        sum(row["_size"] for row in rows), 1
    )


def _nearest_centroid(features: Sequence[str], means: dict[int, list[float]]) -> Column:
    def distance(mean: list[float]) -> str:
        return " + ".join(
            f"pow({name} - ({at!r}D), 2)" for name, at in zip(features, mean)
        )

    candidates = ", ".join(
        f"({distance(mean)}, {label})" for label, mean in sorted(means.items())
    )
    return expr(f"least({candidates}).col2")

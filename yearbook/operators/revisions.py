"""Deduplication and upserts for records with multiple revisions.

These operators use aggregations rather than windows. Partial aggregation runs before the shuffle,
so a key with millions of duplicates shuffles only one row per task. Null is a valid key value.
When rows are range-partitioned by key, only hot keys are deduplicated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, struct, xxhash64

from yearbook.functions import quoted
from yearbook.operators.balance import SALTS_PER_TASK, can_broadcast, get_skew_threshold
from yearbook.operators.relational import join_null_safe
from yearbook.sources.scratch import stage_as_table

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the ``order`` columns."""
    return _pick_per_key(df, keys, order, "max")


def latest_per_key_range_partitioned(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply `latest_per_key` to a stored table, range-partitioning the result by key.

    A single shuffle both deduplicates the rows and clusters the output files by the first key.
    Colocating similar rows also greatly improves compression of shuffle data and output files.
    """
    return latest_per_key(
        _deduplicate_hot_keys(df, keys, order).repartitionByRange(*keys), keys, order
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the ``order`` columns."""
    return _pick_per_key(df, keys, order, "min")


def latest_per_category(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    category_col: str,
    categories: Sequence[str],
    value: str,
) -> DataFrame:
    """Pivot ``categories`` into columns that hold the latest ``value`` for each key.

    Deduplication and pivoting share one shuffle, with a row per key rather than per category.
    """
    filtered = df.filter(col(category_col).isin(*categories))
    latest = (
        filtered.groupBy(*keys)
        .pivot(category_col, list(categories))
        .agg(F.max(struct(*order, value)))
    )
    return latest.select(
        *keys, *[latest[quoted(name)][value].alias(name) for name in categories]
    )


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Merge ``incoming`` into ``existing``, returning one row per key.

    By default an incoming row always replaces the existing one. With ``newer_by``, it does so only
    if it is strictly newer by those columns, which are also used to deduplicate incoming rows.
    ``existing`` has an extra ``action`` column, which is set to 'updated' or 'inserted' where an
    incoming row is applied and is otherwise unchanged.

    ``incoming`` should be read from a stored table. If it is small enough for Spark to broadcast
    its keys, unmatched existing rows pass through without a shuffle. The merged rows are
    partitioned as in `latest_per_key_range_partitioned`.
    """
    if not can_broadcast(incoming):
        return _merge(existing, incoming, keys, newer_by)
    incoming_keys = incoming.select(*keys)
    matched = join_null_safe(existing, incoming_keys, keys, "left_semi")
    unmatched = join_null_safe(existing, incoming_keys, keys, "left_anti")
    return unmatched.unionByName(_merge(matched, incoming, keys, newer_by))


def _merge(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    newer_by: Sequence[str],
) -> DataFrame:
    incoming = _deduplicate_hot_keys(incoming, keys, newer_by)
    combined = existing.withColumn("_stored", lit(True)).unionByName(
        incoming.withColumns({"action": lit(INSERTED), "_stored": lit(False)})
    )
    precedence_sql = _struct_sql([*newer_by, "_stored"]) if newer_by else "NOT _stored"
    payload_sql = _struct_sql(
        column for column in combined.columns if column not in keys
    )
    merged = (
        combined.repartitionByRange(*keys)
        .groupBy(*keys)
        .agg(
            expr(f"max_by({payload_sql}, {precedence_sql}) AS _row"),
            expr("bool_or(_stored) AS _known"),
        )
    )
    action = expr(f"IF(_known AND NOT _stored, '{UPDATED}', action)")
    return (
        merged.select("*", "_row.*")
        .withColumn("action", action)
        .select(*existing.columns)
    )


def _deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate keys too large for one task, since range partitioning cannot split a key.

    Rows are counted per hash bucket rather than per key, so detecting skew shuffles very little.
    """
    skew_threshold = get_skew_threshold(df.sparkSession)
    num_buckets = SALTS_PER_TASK * df.count() // skew_threshold + 1
    bucketed = df.withColumn("_slot", pmod(xxhash64(*keys), lit(num_buckets)))
    hot_buckets = (
        bucketed.groupBy("_slot")
        .count()
        .filter(col("count") > skew_threshold)
        .select("_slot")
    )
    if hot_buckets.isEmpty():
        return df
    hot_buckets = broadcast(stage_as_table(hot_buckets))
    hot_rows, other_rows = (
        bucketed.join(hot_buckets, "_slot", how).drop("_slot")
        for how in ("semi", "anti")
    )
    return other_rows.unionByName(stage_as_table(latest_per_key(hot_rows, keys, order)))


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    other_cols = [column for column in df.columns if column not in (*keys, *order)]
    deduplicated = df.groupBy(*keys).agg(
        expr(f"{agg_func}({_struct_sql([*order, *other_cols])}) AS _row")
    )
    return deduplicated.selectExpr(
        *[quoted(c) if c in keys else f"_row.{quoted(c)}" for c in df.columns]
    )


def _struct_sql(columns: Iterable[str]) -> str:
    return f"struct({', '.join(map(quoted, columns))})"

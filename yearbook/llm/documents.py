"""Shared helpers for corpus operators: tokenization, document keys and adding result columns.

A documents table has an integer ``doc_id``, a string ``text`` and any other columns. Unless an
operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- documents are ordered by ``doc_id``, nulls last, with ties broken by the hash of the text;
- rows with the same id and text are one document, and each row receives that document's result;
- other columns pass through, but a result column overwrites an input column of the same name;
- an empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    lpad,
    min_by,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    unhex,
    xxhash64,
)

from yearbook.session import session_settings
from yearbook.sources.scratch import stage_as_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Shuffle files are not needed after staging, but would otherwise stay on disk until the next GC.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared storage to survive executor loss, and clean up shuffle files."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return stage_as_table(df)


def null_to_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Return the number of `words` as a long."""
    return size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def covered_length(starts: Column, width: Column | int) -> Column:
    """Count the positions covered by fixed-width windows, given their distinct start positions."""

    def sum_covered(sorted_starts: Column) -> Column:
        gaps = transform(
            sorted_starts, lambda start, i: get(sorted_starts, i + 1) - start
        )
        return aggregate(
            gaps, expr("0L"), lambda acc, gap: acc + least(gap, lit(width))
        )

    return let(sort_array(starts), sum_covered)


def document_key() -> Column:
    """Return a non-null 17-byte key that identifies a document and sorts in document order."""
    unsigned_id = col("doc_id").cast("long").bitwiseXOR(-(2**63))
    id_prefix = coalesce(lpad(F.hex(unsigned_id), 18, "0"), lit("F" * 18))
    return unhex(concat(id_prefix, lpad(F.hex(xxhash64("text")), 16, "0")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting columns of the same name.

    The struct is wrapped in ``explode`` so that downstream filters reuse it instead of recomputing it.
    """
    struct_col = unique_column_name(df, "result")
    exploded = df.select("*", explode(array(struct)).alias(struct_col))
    return (
        exploded.drop(*exploded.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``docs``. ``results`` must have at most one row per ``doc_key``."""
    join_key = unique_column_name(docs, "doc_key")
    struct_col = unique_column_name(docs, "joined")
    result_cols = results.drop("doc_key").columns
    nested_results = results.select(
        col("doc_key").alias(join_key), F.struct(*result_cols).alias(struct_col)
    )
    joined = docs.withColumn(join_key, document_key()).join(
        nested_results, join_key, "left"
    )
    return (
        joined.drop(join_key, *result_cols)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn("n_chars", length("text").cast("long"))


def deduplicate_by_document_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per document and add its document key as ``key_col``.

    Among duplicates, keep the row whose non-text columns sort first when cast to a string.
    """
    other_cols = [f"`{name.replace('`', '``')}`" for name in docs.drop("text").columns]
    first_row = min_by(F.struct("*"), F.struct(*other_cols).cast("string")).alias("row")
    return (
        docs.groupBy(document_key().alias(key_col))
        .agg(first_row)
        .select(key_col, "row.*")
    )

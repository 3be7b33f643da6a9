"""Build a training mix from raw documents: clean, deduplicate, decontaminate, pseudonymize, mix.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous
stage and ``sf_dir`` is the input table directory. All stages but the last preserve the input
columns. See `yearbook.llm.documents` and each operator for how edge-case rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from yearbook.llm.decontamination import drop_contaminated
from yearbook.llm.documents import read_table, stage
from yearbook.llm.jobs import DEFAULT_MIX_CONFIG, get_surrogate_key
from yearbook.llm.mixing import plan_mix
from yearbook.llm.quality import filter_by_quality
from yearbook.llm.simhash import drop_near_duplicates
from yearbook.llm.surrogates import replace_entities
from yearbook.session import create_session
from yearbook.sources.scratch import new_scratch_path


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop null, short, repetitive or low-quality documents."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, even with different parameter values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, keeping every row."""
    return replace_entities(docs, get_surrogate_key(spark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight into shuffled shards, with one row per sampled document segment."""
    return plan_mix(docs, DEFAULT_MIX_CONFIG).texts()


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_surrogates", pseudonymize),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the result of each.

    Results are written to the shared scratch directory. If ``output_path`` is given, the final
    result is written there instead; that path must not already exist.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, sf_dir))
    _, final_stage_fn = STAGES[-1]
    result_path = output_path or new_scratch_path(spark)
    final_stage_fn(spark, docs, sf_dir).write.parquet(result_path)
    return spark.read.parquet(result_path)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("input", help="folder with the tables documents and benchmark")
    parser.add_argument("result", help="new folder to write the mix to, as Parquet")
    args = parser.parse_args()
    run(create_session(), args.input, args.result)


if __name__ == "__main__":
    main()

"""Jobs that run each corpus operator on a full table with production settings.

Each job is called as ``job(spark, data_dir)``, where ``data_dir`` contains the Parquet tables
``documents``, ``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    zeroifnull,
)

from yearbook.errors import MissingSettingError
from yearbook.llm.archive import ContentArchive, build_page_index
from yearbook.llm.decontamination import flag_contaminated
from yearbook.llm.documents import read_table, words
from yearbook.llm.html_text import extract_text
from yearbook.llm.mixing import MixConfig, plan_mix
from yearbook.llm.quality import assess_quality
from yearbook.llm.simhash import find_near_duplicate_groups
from yearbook.llm.substrings import remove_repeated_spans
from yearbook.llm.surrogates import replace_entities
from yearbook.llm.token_counts import count_tokens
from yearbook.llm.toxicity import train_toxicity
from yearbook.llm.warc import read_warc, write_warc
from yearbook.sources.scratch import new_scratch_path

SURROGATE_KEY_SETTING = "spark.yearbook.surrogates.secret"
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
DEFAULT_MIX_CONFIG = MixConfig(
    weights=lambda sources: [i % 3 + 1 for i in range(len(sources))]
)


def get_surrogate_key(spark: SparkSession) -> str | None:
    """Return the secret key for generating surrogates from the session config, or None if unset."""
    return spark.conf.get(SURROGATE_KEY_SETTING, None)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogate values and count the replacements."""
    return replace_entities(
        _read_texts(spark, data_dir), get_surrogate_key(spark), count_as="n_replaced"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, ``kept`` flag and text after line filtering."""
    return assess_quality(_read_texts(spark, data_dir)).drop("text")


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    if not (model_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingSettingError(
            f"set TOKENIZER_DIR to the folder with {TOKENIZER_FILE}"
        )
    return count_tokens(
        _read_texts(spark, data_dir), os.path.join(model_dir, TOKENIZER_FILE)
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_whole_tokens",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the item with the highest coverage."""
    flagged = flag_contaminated(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match_cols = ["item_id", "coverage", "changed_slots"]
    return flagged.select("doc_id", "contaminated", "n_items", *best_match_cols)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that passage deduplication removes from each document and hash the rest."""
    digest = sha2(array_join(words(col("kept_text")), " "), 256).alias("kept_sha256")
    deduplicated = remove_repeated_spans(_read_texts(spark, data_dir), min_words=20)
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mix, with its source's target."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG
    ).usage()


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the pages, export the archive as WARC files, and return an index of those files.

    The archive and the WARC files are written under ``output``, which defaults to a new directory
    under ``spark.checkpoint.dir``.
    """
    output_dir = output or new_scratch_path(spark)
    archive = ContentArchive(spark, f"{output_dir}/archive")
    archive.store_pages(read_table(spark, data_dir, "pages"))
    write_warc(archive.records(), f"{output_dir}/warc")
    return build_page_index(read_warc(spark, f"{output_dir}/warc"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout set's labels."""
    docs = _read_texts(spark, data_dir)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    scored = model.score(docs, threshold=TOXICITY_THRESHOLD)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


JOBS = (
    page_texts,
    document_quality,
    near_duplicates,
    repeated_passages,
    benchmark_contamination,
    pseudonymized_documents,
    toxicity_scores,
    document_tokens,
    source_mix,
    archived_pages,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% holdout set; false for a null ID."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)

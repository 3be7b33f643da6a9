"""Test the corpus jobs and pipeline on the provided dataset, and each stage on edge-case rows."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm.samples import words_of
from tests.support.compare import assert_same_rows
from yearbook.llm import jobs, statements
from yearbook.llm.__main__ import main
from yearbook.llm.documents import read_table, stage

PII_PATTERN = r"\w\S*@\S+\w|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|\d{16}|AKIA\w{16}"


@pytest.fixture(scope="module")
def database(given):
    connection = duckdb.connect()
    for name in ("documents", "pages", "labels", "benchmark"):
        connection.read_parquet(f"{given.dir}/{name}.parquet").create_view(name)
    return connection


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (jobs.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["repeated_passages", "archived_pages"],
)
def test_job_matches_reference_sql(spark, given, database, job, statement):
    assert_same_rows(job(spark, given.dir), database.sql(statement).to_arrow_table())


def test_cli_writes_visible_text_of_every_page(spark, given, database, tmp_path):
    main(["page_texts", given.dir, str(tmp_path / "texts")])
    texts = {
        row.page_id: row.text
        for row in spark.read.parquet(str(tmp_path / "texts")).collect()
    }
    for page_id, page in database.sql(
        "SELECT page_id, coalesce(html, '') FROM pages"
    ).fetchall():
        stripped = re.sub(r"(?s)<head>.*</head>|<[^>]*>", " ", page)
        assert set(words_of(texts[page_id])) - {"*"} == set(
            words_of(html.unescape(stripped))
        ) - {"*"}


def test_toxicity_model_is_accurate_without_label_leakage(
    spark, given, database, tmp_path
):
    labels = dict(database.sql("SELECT doc_id, toxic FROM labels").fetchall())
    rows = sorted(jobs.toxicity_scores(spark, given.dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(correct) >= 0.93 * len(correct)

    (tmp_path / "documents.parquet").symlink_to(f"{given.dir}/documents.parquet")
    flip_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    flipped_labels_df = read_table(spark, given.dir, "labels").selectExpr(
        "doc_id", flip_expr
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(jobs.toxicity_scores(spark, str(tmp_path)).collect()) == rows


def test_pipeline_applies_every_stage_end_to_end(spark, given, database):
    docs = read_table(spark, given.dir, "documents")
    outputs = []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, given.dir, "documents").dtypes
        docs = stage(stage_fn(spark, docs, given.dir))
        outputs.append(docs.collect())
    cleaned, deduped, decontaminated, pseudonymized = (
        {r.doc_id: r.text for r in rows} for rows in outputs[:4]
    )

    labeled = database.sql(
        "SELECT doc_id, quality, text FROM labels JOIN documents USING (doc_id)"
    )
    correct = [
        (i in cleaned) == quality
        for i, quality, text in labeled.fetchall()
        if len(words_of(text)) > 9
    ]
    assert sum(correct) >= 0.98 * len(correct)
    assert len(set(deduped.values())) == len(deduped) < len(cleaned)
    items = [text for (text,) in database.sql("SELECT text FROM benchmark").fetchall()]
    contaminated_ids = {
        i for i, text in deduped.items() if any(item in text for item in items)
    }
    assert (
        contaminated_ids and contaminated_ids <= deduped.keys() - decontaminated.keys()
    )
    assert len(deduped) - len(decontaminated) <= 1.1 * len(contaminated_ids)
    assert pseudonymized.keys() == decontaminated.keys()
    pii_before = set(re.findall(PII_PATTERN, " ".join(decontaminated.values())))
    pii_after = set(re.findall(PII_PATTERN, " ".join(pseudonymized.values())))
    assert len(pii_before) == len(pii_after) > 0 and not pii_before & pii_after
    word_counts = Counter()
    for segment in outputs[-1]:
        word_counts[segment.source] += len(words_of(segment.text))
    assert word_counts.total() == pytest.approx(
        sum(len(words_of(t)) for t in pseudonymized.values()), abs=20
    )
    assert word_counts[min(word_counts)] == pytest.approx(
        max(word_counts.values()) / 3, abs=1
    )
    assert Counter(corpus_pipeline.run(spark, given.dir).collect()) == Counter(
        outputs[-1]
    )


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, given, odd, name, apply):
    result = apply(spark, odd, given.dir)
    assert {(row.doc_key, row["a.b"]) for row in result.collect()} == {("mine", "mine")}
    assert result.dtypes == odd.dtypes or name == corpus_pipeline.STAGES[-1][0]
    assert apply(spark, odd.limit(0), given.dir).isEmpty()

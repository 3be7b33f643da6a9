"""Streams end like their batch counterparts, whatever the order, the batches and the stops."""

import random
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.support import plain
from tests.support.compare import as_tuples, assert_same_rows
from tests.support.inputs import Inputs, fetch_timestamp
from tests.support.plans import stored_plans
from yearbook.sources import feeds, stored_tables
from yearbook.sources.store import Store
from yearbook.streaming import arrivals, crawl, indicators

STREAMS = {
    crawl.stream_page_history: [feeds.COUNTRY_PAGES],
    crawl.stream_crawl_health: [feeds.COUNTRY_PAGES],
    indicators.stream_mortality_intake: [feeds.MORTALITY],
    indicators.stream_conflict_levels: [feeds.CONFLICT],
    indicators.stream_wealth_health_panel: [feeds.GDP, feeds.LIFE],
}


def test_streamed_pages_give_the_current_history_in_several_batches(
    spark, given, tmp_path
):
    history = crawl.stream_page_history(spark, given.dir, str(tmp_path))
    assert_same_rows(history, plain.expected_country_history(given))
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) > 1


def test_a_rewritten_file_is_not_passed_over_in_silence(spark, awkward, tmp_path):
    responses = awkward.rows(feeds.COUNTRY_PAGES)
    source = Inputs.write(tmp_path / "in", {feeds.COUNTRY_PAGES: responses[:5]})
    root = Store(spark, str(tmp_path / "out"))
    arrivals.stream_table(spark, source.dir, feeds.COUNTRY_PAGES, root)
    Inputs.write(tmp_path / "in", {feeds.COUNTRY_PAGES: responses})
    with pytest.raises(ValueError, match="has changed"):
        arrivals.stream_table(spark, source.dir, feeds.COUNTRY_PAGES, root)


@pytest.mark.parametrize("job", STREAMS)
def test_a_stream_resumes_without_loss_or_doubling(
    spark, awkward, tmp_path, monkeypatch, stop_before_publishing, job
):
    source = Inputs(tmp_path / "in")
    rows = {table: awkward.rows(table) for table in STREAMS[job]}
    for table_rows in rows.values():
        random.Random(9).shuffle(table_rows)

    def deliver_and_run(third):
        for table, table_rows in rows.items():
            source.delivering(table, table_rows[third::3])
        return job(spark, source.dir, str(tmp_path / "out"))

    def stop_after_storing(stream, root, handle, *mode):
        def handle_and_stop(batch):
            handle(batch)
            raise InterruptedError("stopped by the test")

        arrivals.for_each_batch(stream, root, handle_and_stop, *mode)

    with monkeypatch.context() as patch:
        patch.setattr(f"{job.__module__}.for_each_batch", stop_after_storing)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            deliver_and_run(0)

    stop_before_publishing(2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        deliver_and_run(1)

    is_history = job is crawl.stream_page_history
    expected = (
        plain.expected_country_history(awkward)
        if is_history
        else awkward.stated(job.__name__)
    )
    assert_same_rows(deliver_and_run(2), expected)


@pytest.mark.parametrize("job", STREAMS)
def test_a_stream_may_start_before_anything_has_arrived(spark, empty, tmp_path, job):
    for table in STREAMS[job]:
        (tmp_path / f"{table.name}.parquet").mkdir()
    result = job(spark, str(tmp_path))
    assert result.isEmpty()
    assert result.dtypes == job(spark, empty.dir).dtypes


def test_a_small_batch_reads_one_bucket_of_the_stored_tolls(
    spark, tmp_path, monkeypatch
):
    def reports(count, deaths, hour):
        return spark.range(count).select(
            col("id").alias("row_id"),
            col("id").cast("string").alias("entity"),
            lit(2000).alias("year"),
            lit(fetch_timestamp(hour)).alias("fetched_at"),
            *[lit(deaths).cast("long").alias(c) for c in feeds.CONFLICT_DEATH_COLUMNS],
        )

    monkeypatch.setattr(stored_tables, "BUCKET_ROWS", 50)
    tolls = indicators.open_tolls_table(Store(spark, str(tmp_path)))
    indicators.upsert_conflict_reports(tolls, reports(1000, deaths=1, hour=0))
    with stored_plans() as stored:
        indicators.upsert_conflict_reports(tolls, reports(1, deaths=400, hour=1))
    assert (
        len(set(re.findall(r"/rows/buckets=20/bucket=\d+", "".join(stored[spark]))))
        == 1
    )
    assert "/rows]" not in "".join(stored[spark])
    counts = tolls.store.current().read("counts")
    assert as_tuples(counts) == [(2000, "Alto", 1, 1200), (2000, "Baixo", 999, 2997)]
    assert tolls.read().count() == 1000


def test_a_running_stream_leaves_the_settings_of_its_session_alone(
    spark, awkward, tmp_path
):
    root = Store(spark, str(tmp_path))
    setting = "spark.sql.shuffle.partitions"
    seen = set()
    stream = arrivals.stream_table(spark, awkward.dir, feeds.CONFLICT, root)

    def note(batch):
        seen.add((batch.sparkSession.conf.get(setting), spark.conf.get(setting)))

    arrivals.for_each_batch(stream, root, note, settings={setting: "2"})
    assert seen == {("2", spark.conf.get(setting))}

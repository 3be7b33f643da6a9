"""Tests for rows rejected during cleaning and for ingesting files into feeds.

The files and their defects are synthetic.
"""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import plain
from tests.support.compare import as_dicts, as_tuples, assert_same_rows
from tests.support.inputs import Inputs, fetch_timestamp, response
from yearbook.errors import MissingColumnsError
from yearbook.plans.intake import cleaning
from yearbook.plans.intake.current import read_physician_density
from yearbook.plans.intake.downloads import ingest_csv_downloads
from yearbook.plans.intake.exchange import csv_round_trip, import_published_csv
from yearbook.plans.intake.religion import dominant_religion
from yearbook.plans.upkeep import deliveries
from yearbook.plans.upkeep.deliveries import import_downloads, preview_download_changes
from yearbook.sources import feeds
from yearbook.sources.store import Store


def make_csv_responses(*bodies):
    return [
        response(feeds.CSV_DOWNLOADS, n, body) for n, body in enumerate(bodies, start=1)
    ]


def test_rows_without_valid_year_are_rejected_with_reason(spark, awkward, tmp_path):
    cleaning.clean_physicians(spark, awkward.dir, str(tmp_path))
    rejects = as_dicts(Store(spark, str(tmp_path)).current().read("rejects"))
    assert {row["row_id"]: row["reason"] for row in rejects} == {
        row["row_id"]: "missing_year" if row["period"] is None else "unreadable_period"
        for row in awkward.rows(feeds.PHYSICIANS)
        if plain.integer(row["period"]) is None
    }


@pytest.mark.parametrize(
    ("job", "feed", "column"),
    [
        (cleaning.clean_gdp, feeds.GDP, feeds.GDP_COLUMN),
        (cleaning.clean_mortality, feeds.MORTALITY, "sex"),
        (cleaning.classify_conflict, feeds.CONFLICT, "year"),
        (dominant_religion, feeds.RELIGION, "shinto_all"),
    ],
)
def test_missing_column_error_names_feed_and_column(
    spark, awkward, tmp_path, job, feed, column
):
    feed.append(feed.read(spark, awkward.dir).drop(column), str(tmp_path))
    with pytest.raises(MissingColumnsError, match=f"{feed.name}.*{column}"):
        job(spark, str(tmp_path))


def test_ingested_downloads_match_reference_csv_parser(spark, inputs):
    assert_same_rows(
        ingest_csv_downloads(spark, inputs.dir),
        plain.expected_downloaded_indicators(inputs),
    )


def test_record_numbers_follow_file_order_in_large_file(spark, tmp_path):
    body = f"Entity,Year,{feeds.GDP_COLUMN}\n" + "".join(
        f"A,1,{n}\n" for n in range(1, 30_001)
    )
    dataset = Inputs.write(tmp_path, {feeds.CSV_DOWNLOADS: make_csv_responses(body)})
    numbered_df = ingest_csv_downloads(spark, dataset.dir).select("record_no", "value")
    assert as_tuples(numbered_df) == [(n, n) for n in range(1, 30_001)]


def test_malformed_files_and_records_are_quarantined(spark, tmp_path):
    gdp_csv = (
        f"Year,Entity,{feeds.GDP_COLUMN}\n2010,Arvia,5\n\n2011,Arvia\nsoon,Arvia,6\n"
    )
    dataset = Inputs.write(
        tmp_path / "in",
        {feeds.CSV_DOWNLOADS: make_csv_responses(gdp_csv, "", "<p>\n404")},
    )
    ingest_csv_downloads(spark, dataset.dir, str(tmp_path / "out"))
    quarantine_df = Store(spark, str(tmp_path / "out")).current().read("quarantine")
    assert as_tuples(quarantine_df.drop("url")) == [
        (1, 2, "wrong_field_count", "2011,Arvia"),
        (1, 3, "unreadable_year", "soon,Arvia,6"),
        (2, 0, "empty_file", None),
        (3, 0, "header_lacks_entity_or_year", "<p>"),
    ]
    assert list(tmp_path.glob(f"out/*/indicators/indicator={feeds.GDP_COLUMN}"))


def test_second_export_overwrites_first(spark, awkward, tmp_path):
    csv_round_trip(spark, awkward.dir, str(tmp_path))
    rerun_df = csv_round_trip(spark, awkward.dir, str(tmp_path))
    assert_same_rows(rerun_df, awkward.stated("csv_round_trip"))


@pytest.mark.parametrize("multi_line", [True, False])
def test_later_published_record_supersedes_earlier_record(spark, tmp_path, multi_line):
    path = tmp_path / "doctors.csv"
    for records in (
        "Arvia,2010,1,x\nBrem,2010,2,x\n",
        "Arvia,2010,3,x\nARVIA,2010,4,x\n",
    ):
        path.write_text(f"Location,Period,Value,Remark\n{records}")
        import_published_csv(
            spark, str(path), feeds.PHYSICIANS, str(tmp_path), multi_line
        )
    density_df = read_physician_density(spark, str(tmp_path))
    assert as_tuples(density_df) == [("arvia", 2010, 4), ("brem", 2010, 2)]


def test_strict_import_writes_nothing_on_invalid_year(spark, tmp_path):
    path = tmp_path / "gdp.csv"
    path.write_text(f"Entity,Year,{feeds.GDP_COLUMN}\nArvia,2010,1\nArvia,soon,2\n")
    with pytest.raises(SparkRuntimeException, match="not an integer: soon"):
        import_published_csv(
            spark, str(path), feeds.GDP, str(tmp_path), strict_years=True
        )
    assert not feeds.GDP.exists(spark, str(tmp_path))


def test_import_appends_downloads_to_feeds_idempotently(spark, tmp_path):
    responses = make_csv_responses(
        f"Entity,Year,{feeds.GDP_COLUMN}\nArvia,2010,5.5\n,2011,NA\nBrem,never,1\n",
        f"Entity,Year,{','.join(feeds.CONFLICT_DEATH_COLUMNS)}\nArvia,2010,1,2,3\n",
        f"Entity,Year,{feeds.CONFLICT_DEATH_COLUMNS[0]}\nBrem,2010,1\n",
    )
    existing_rows = [
        {
            "row_id": 7,
            "entity": "Arvia",
            "year": 2010,
            "fetched_at": fetch_timestamp(-1),
        }
    ]
    dataset = Inputs.write(tmp_path, {feeds.CSV_DOWNLOADS: responses}).delivering(
        feeds.GDP, existing_rows
    )
    for _ in range(2):
        import_downloads(spark, dataset.dir)

    def read_feed_rows(feed):
        return as_tuples(feed.read(spark, dataset.dir).drop("code", "fetched_at"))

    assert read_feed_rows(feeds.GDP)[1:] == [(8, "Arvia", 2010, "5.5")]
    assert read_feed_rows(feeds.CONFLICT) == [(1, "Arvia", 2010, 1, 2, 3)]
    assert not feeds.LIFE.exists(spark, dataset.dir)


def test_preview_classifies_effect_of_each_downloaded_value(spark, empty, tmp_path):
    records = "".join(f" ARVIA,{year},5\n" for year in range(2010, 2015))
    existing_rows = [(2011, "5.0", 9), (2012, "4", 0), (2013, "4", 1), (2014, "NA", 0)]
    tables = {
        feeds.CSV_DOWNLOADS: make_csv_responses(
            f"Entity,Year,{feeds.LIFE_COLUMN}\n{records}Arvia,2015,NA"
        ),
        feeds.LIFE: [
            {
                "row_id": year,
                "entity": "Arvia",
                "year": year,
                "fetched_at": fetch_timestamp(hour),
            }
            | {feeds.LIFE_COLUMN: value}
            for year, value, hour in existing_rows
        ],
    }
    preview_df = preview_download_changes(spark, empty.replacing(tmp_path, tables).dir)
    assert as_tuples(preview_df) == [
        (feeds.LIFE_COLUMN, "arvia", 2010, None, 5, "new"),
        (feeds.LIFE_COLUMN, "arvia", 2011, 5, 5, "confirmed"),
        (feeds.LIFE_COLUMN, "arvia", 2012, 4, 5, "revised"),
        (feeds.LIFE_COLUMN, "arvia", 2013, 4, 5, "stale"),
        (feeds.LIFE_COLUMN, "arvia", 2014, None, 5, "revised"),
    ]


def test_import_applies_exactly_the_previewed_changes(spark, inputs, tmp_path):
    dataset = inputs.without(tmp_path, *deliveries.DOWNLOADED_MEASURES)
    for feed in deliveries.DOWNLOADED_MEASURES:
        dataset.delivering(feed, inputs.rows(feed))

    def read_current_values():
        return {
            row[:3]: row.stored_value
            for feed in deliveries.DOWNLOADED_MEASURES
            for row in deliveries.unpivot_stored_values(
                feed.read(spark, dataset.dir), feed
            ).collect()
        }

    changes_df = preview_download_changes(spark, dataset.dir).filter(
        "effect IN ('new', 'revised')"
    )
    expected = read_current_values() | {
        row[:3]: row.downloaded_value for row in changes_df.collect()
    }
    import_downloads(spark, dataset.dir)
    assert read_current_values() == expected


def test_import_quarantines_skipped_records_with_reason(spark, tmp_path):
    responses = make_csv_responses(
        f"Entity,Year,{feeds.GDP_COLUMN}\nArvia,2010,NA\n,2010,5\nArvia,soon,5",
        f"Entity,Year,{feeds.CONFLICT_DEATH_COLUMNS[0]}\nArvia,2010,3",
        "Entity,Year,rainfall\nArvia,2010,3",
    )
    dataset = Inputs.write(tmp_path, {feeds.CSV_DOWNLOADS: responses})
    import_downloads(spark, dataset.dir)
    rejects_df = (
        Store(spark, dataset.dir)
        .child(deliveries.REJECTS_FOLDER)
        .current()
        .read("quarantine")
    )
    assert [reason for *_, reason, _ in as_tuples(rejects_df)] == [
        "unreadable_value",
        "missing_name",
        "unreadable_year",
        "missing_measure",
        "no_known_measure",
    ]
    assert not any(
        feed.exists(spark, dataset.dir) for feed in deliveries.DOWNLOADED_MEASURES
    )

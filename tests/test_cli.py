"""Tests for the CLI, run in-process with the shared test Spark session."""

import pytest

from tests.support.compare import as_tuples
from yearbook.catalog import all_jobs
from yearbook.cli import main
from yearbook.sources import feeds


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith((".", "?")) for line in lines)


def test_import_enforces_one_continent_per_country(spark, tmp_path):
    path = tmp_path / "continents.csv"

    def import_records(records):
        path.write_text(f"country,continent\n{records}")
        main(["import", "continent_lookup", str(path), "--input", str(tmp_path)])

    import_records("Arvia,asia\n")
    import_records(" ARVIA,asia\nBrem,europe\nBrem,europe\nDulo,\n")
    with pytest.raises(ValueError, match="'brem' a second continent"):
        import_records("Brem,asia\nTesh,asia\n")
    continents_df = feeds.CONTINENTS.read(spark, str(tmp_path))
    assert as_tuples(continents_df) == [("arvia", "asia"), ("brem", "europe")]


def test_run_rejects_output_dir_for_job_that_writes_nothing(capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_countries", "--input", "in", "--output", "out"])
    assert "use --result" in capsys.readouterr().err

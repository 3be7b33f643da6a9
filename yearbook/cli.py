"""CLI, run with ``python -m yearbook`` or ``spark-submit yearbook/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from yearbook.catalog import all_jobs
from yearbook.errors import (
    ConstraintViolationError,
    MissingColumnsError,
    MissingSettingError,
)
from yearbook.plans.crawl.fetching import crawl_countries, fetch_pages
from yearbook.plans.intake.exchange import import_continents, import_published_csv
from yearbook.plans.upkeep.deliveries import import_downloads
from yearbook.plans.warehouse.load import WAREHOUSE_FOLDER, stored_warehouse
from yearbook.plans.warehouse.publish import get_configured_database, publish_warehouse
from yearbook.plans.warehouse.reports import publish_reports
from yearbook.plans.warehouse.views import register_views, run_sql
from yearbook.session import create_session
from yearbook.sources import feeds
from yearbook.sources.literals import literal_table
from yearbook.sources.store import Store
from yearbook.sources.web import UrlFetcher

_JOB_OPTIONS = ("output", "strict", "latest_only", "cut")
_FEEDS_BY_NAME = {feed.name: feed for feed in feeds.FEEDS}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job_fn in all_jobs().items():
            print(
                f"{name:31}{inspect.getdoc(job_fn).splitlines()[0].replace('``', '')}"
            )
        return
    if args.command == "run":
        job_params = inspect.signature(all_jobs()[args.job]).parameters
        for option in _get_job_options(args).keys() - job_params.keys():
            hint = "; use --result to keep its rows" if option == "output" else ""
            parser.error(f"{args.job} takes no --{option.replace('_', '-')}{hint}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("yearbook").setLevel(logging.INFO)
    try:
        args.handler(create_session(args.master, dict(args.conf)), args)
    except (
        FileNotFoundError,
        ConstraintViolationError,
        MissingColumnsError,
        MissingSettingError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        all_jobs()[args.job](spark, args.input, **_get_job_options(args)), args
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        run_sql(stored_warehouse(_get_warehouse_store(spark, args)), args.text), args
    )


def _publish_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_reports(
        stored_warehouse(_get_warehouse_store(spark, args)), Store(spark, args.output)
    )


def _register_views(spark: SparkSession, args: argparse.Namespace) -> None:
    register_views(_get_warehouse_store(spark, args), args.database)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_warehouse(
        stored_warehouse(_get_warehouse_store(spark, args)),
        get_configured_database(spark),
    )


def _run_crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    fetcher = UrlFetcher(headers={"User-Agent": args.user_agent})
    for table, urls in (
        (feeds.INDEX_PAGES, args.index_url),
        (feeds.CSV_DOWNLOADS, args.csv_url),
    ):
        if urls:
            urls_df = literal_table(spark, [[url] for url in urls], "url string")
            fetch_pages(urls_df, table, args.input, fetcher)
    if feeds.INDEX_PAGES.exists(spark, args.input):
        crawl_countries(spark, args.input, fetcher, refetch=args.refetch)
    if args.csv_url:
        import_downloads(spark, args.input)


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.table == feeds.CONTINENTS.name:
        import_continents(spark, args.csv, args.input)
    else:
        feed = _FEEDS_BY_NAME[args.table]
        import_published_csv(
            spark, args.csv, feed, args.input, args.multi_line, args.strict_years
        )


def _get_warehouse_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.output).child(WAREHOUSE_FOLDER)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.result:
        df.write.parquet(args.result)
    else:
        df.show(args.show, truncate=60)


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    return {name: getattr(args, name) for name in _JOB_OPTIONS if getattr(args, name)}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="yearbook", description="A country-by-year warehouse."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    input_options = argparse.ArgumentParser(add_help=False)
    input_options.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--output", required=True, help="the --output of the job that loaded it"
    )
    result_options = argparse.ArgumentParser(add_help=False)
    result_options.add_argument(
        "--result", help="new folder to write the rows to, as Parquet"
    )
    result_options.add_argument(
        "--show", type=int, default=20, help="rows to print without --result"
    )

    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[input_options, result_options], help="run a job"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--output", help="folder in which the job publishes what it stores"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="load nothing if any row is faulty"
    )
    run_parser.add_argument(
        "--latest-only", action="store_true", help="refresh from latest revisions"
    )
    run_parser.add_argument(
        "--cut",
        type=_parse_timestamp,
        help="UTC time at which a mortality increment begins",
    )
    run_parser.set_defaults(handler=_run_job)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[warehouse_options, result_options],
        help="query a loaded warehouse",
    )
    sql_parser.add_argument(
        "text", help="SQL over dim_time, dim_place, dim_religion and fact_population"
    )
    sql_parser.set_defaults(handler=_run_query)

    report_parser = subparsers.add_parser(
        "report", parents=[warehouse_options], help="store its profile and answers"
    )
    report_parser.set_defaults(handler=_publish_reports)

    register_parser = subparsers.add_parser(
        "register", parents=[warehouse_options], help="name it in the catalog"
    )
    register_parser.add_argument("--database", default="default")
    register_parser.set_defaults(handler=_register_views)

    publish_parser = subparsers.add_parser(
        "publish", parents=[warehouse_options], help="copy it to the JDBC database"
    )
    publish_parser.set_defaults(handler=_publish)

    crawl_parser = subparsers.add_parser(
        "crawl", parents=[input_options], help="fetch pages and CSV files"
    )
    crawl_parser.add_argument(
        "--index-url", action="append", default=[], help="a list of countries"
    )
    crawl_parser.add_argument(
        "--csv-url", action="append", default=[], help="an indicator file"
    )
    crawl_parser.add_argument(
        "--refetch", action="store_true", help="also fetch pages that are done"
    )
    crawl_parser.add_argument("--user-agent", default="yearbook")
    crawl_parser.set_defaults(handler=_run_crawl)

    import_parser = subparsers.add_parser(
        "import", parents=[input_options], help="append a CSV file to a table"
    )
    import_parser.add_argument(
        "table", choices=[*_FEEDS_BY_NAME, feeds.CONTINENTS.name]
    )
    import_parser.add_argument(
        "csv", help="a file, or a folder of files with equal headers"
    )
    import_parser.add_argument(
        "--single-line",
        dest="multi_line",
        action="store_false",
        help="no field spans lines, so that many tasks can share a large file",
    )
    import_parser.add_argument(
        "--strict-years", action="store_true", help="refuse a file with a bad year"
    )
    import_parser.set_defaults(handler=_import_csv)
    return parser

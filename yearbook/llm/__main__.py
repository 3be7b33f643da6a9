"""CLI for the corpus jobs: ``python -m yearbook.llm JOB INPUT RESULT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from yearbook.llm.jobs import JOBS
from yearbook.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="yearbook.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        job_parser.add_argument("input", help="folder of the input tables")
        job_parser.add_argument("result", help="new folder to write the rows to")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(create_session(), args.input).write.parquet(args.result)


if __name__ == "__main__":
    main()

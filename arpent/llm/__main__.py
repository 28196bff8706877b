"""Command-line interface for the corpus jobs: ``python -m arpent.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from arpent.jobs.registry import discover_jobs
from arpent.llm import queries
from arpent.session import build_session
from arpent.sources.parquet import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result, and show the first rows."""
    jobs = discover_jobs(queries)
    parser = argparse.ArgumentParser(
        prog="arpent.llm", description="Prepare a text corpus with Spark."
    )
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which the job's own table is replaced",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    write_table(jobs[args.job](spark, args.data), f"{args.output}/{args.job}").show()


if __name__ == "__main__":
    main()

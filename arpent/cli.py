"""Command-line interface. Run it with ``python -m arpent`` or ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arpent.functions import projection
from arpent.jobs import complaints, opportunities
from arpent.jobs.outputs import OUTPUT_DIR_CONF_KEY, ensure_output_schema
from arpent.jobs.registry import get_table_jobs
from arpent.jobs.tables import read_table
from arpent.session import build_session
from arpent.sources import layers
from arpent.sources.parquet import write_table
from arpent.streaming import deliveries

_FOLDER_ARG_HELP = {
    "data": "folder of the input tables",
    "inbox": "folder that receives the files",
    "output": "folder for the results, and for the progress of a stream",
}


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job on the input tables and write its output tables and report."""
    spark.conf.set(OUTPUT_DIR_CONF_KEY, options.output)
    return write_table(
        get_table_jobs()[options.job](spark, options.data),
        f"{options.output}/reports/{options.job}",
    )


def ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load incoming GeoJSON files into one table per layer."""
    schema = ensure_output_schema(spark, options.output, "layers")
    return layers.ingest_layers(
        spark, options.inbox, schema, options.srid
    ).load_report()


def consolidate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load incoming GeoJSON files, union them into one layer and repair its geometries."""
    staging, clean = (
        ensure_output_schema(spark, options.output, name)
        for name in ("staging", "clean")
    )
    return layers.load_consolidate_repair(
        spark, options.inbox, staging, clean, options.srid
    ).audits


def load_complaints(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load incoming complaint files as a point layer."""
    return complaints.load_complaints(spark, options.inbox, options.output)


def follow_deliveries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append the GeoJSON files that arrived since the last run to their layers."""
    schema = ensure_output_schema(spark, options.output, "layers")
    progress_dir = f"{options.output}/progress"
    query, loaded_layers = deliveries.append_deliveries(
        spark, options.inbox, schema, progress_dir, options.srid
    )
    query.awaitTermination()
    return loaded_layers.load_report()


def follow_complaints(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update the counts per municipality with the complaint files that arrived since the last run."""
    return complaints.count_complaints(
        options.inbox, read_table(spark, options.data, "communes"), options.output
    )


def follow_opportunities(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply the changes that arrived since the last run to the opportunities table."""
    return opportunities.update_opportunities(spark, options.inbox, options.output)


def follow_links(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Propagate the opportunity changes that arrived since the last run to the linked chambers."""
    return opportunities.update_links(
        options.inbox, read_table(spark, options.data, "chambers"), options.output
    )


_COMMANDS = {
    run: ("job", "data"),
    ingest: ("inbox", "srid"),
    consolidate: ("inbox", "srid"),
    load_complaints: ("inbox",),
    follow_deliveries: ("inbox", "srid"),
    follow_complaints: ("inbox", "data"),
    follow_opportunities: ("inbox",),
    follow_links: ("inbox", "data"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _parser().parse_args(argv)
    if options.action is None:
        for name, job in sorted(get_table_jobs().items()):
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
    else:
        options.action(build_session(), options).show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="arpent", description="Prepare vector map layers with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "jobs", help="List the jobs that run on the input tables."
    ).set_defaults(action=None)
    for action, arg_names in _COMMANDS.items():
        command = subparsers.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        command.set_defaults(action=action)
        for arg_name in (*arg_names, "output"):
            if arg_name == "job":
                command.add_argument(
                    "job",
                    choices=get_table_jobs(),
                    metavar="JOB",
                    help="a name that 'jobs' lists",
                )
            elif arg_name == "srid":
                command.add_argument(
                    "--srid",
                    type=int,
                    choices=projection.SUPPORTED_SRIDS,
                    default=projection.LAMBERT_93,
                )
            else:
                command.add_argument(
                    f"--{arg_name}", required=True, help=_FOLDER_ARG_HELP[arg_name]
                )
    return parser

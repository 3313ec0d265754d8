"""Run the jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from noticemill.functions.text import PHRASE_DELIMITERS
from noticemill.jobs import JOBS
from noticemill.plans.ingest.partitions import (
    catalog_partitions,
    summarize_landing,
    register_landing_table,
)
from noticemill.plans.ingest.pull import land_run_date
from noticemill.plans.ingest.replica import copy_source_events
from noticemill.plans.listings.lists import read_listed
from noticemill.plans.results.daily import deliver_day
from noticemill.plans.scores.ranking import rank_csv
from noticemill.plans.text.phrases import tokenize_files
from noticemill.session import build_session, persistent_catalog_settings
from noticemill.settings import CATALOG_DATABASE
from noticemill.sources.database import SourceDatabase
from noticemill.sources.dated import DatePartitionedTable, resolve_catalog_name
from noticemill.sources.schemas import INPUT_TABLES
from noticemill.sources.scratch import scratch_scope
from noticemill.sources.tables import table_path
from noticemill.sources.warehouse import Warehouse

# Job-specific parameters, mapped to their CLI flags.
_JOB_OPTIONS = {
    "out_dir": "--out",
    "run_date": "--run-date",
    "every": "--every",
    "database": "--database",
}
_MAX_DISPLAY_ROWS = 50


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job by name."""
    options = {name: value for name in _JOB_OPTIONS if (value := getattr(args, name))}
    result_df = JOBS[args.job](spark, args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, aggregate, store and export the events for one run date."""
    listed = read_listed(spark, args.data, required=True)
    warehouse = Warehouse.under(spark, args.out)
    land_run_date(warehouse.landing, args.database or args.data, args.run_date)
    options = {
        "single_file": not args.many_files,
        "export_listing_labels": args.listing_labels,
    }
    deliver_day(args.run_date, listed, warehouse, **options)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest one run date directly from the source database into the landing table."""
    land_run_date(
        Warehouse.under(spark, args.out).landing, args.database, args.run_date
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the landing table in the catalog and summarize its latest partitions."""
    summary_df = summarize_landing(
        spark, register_landing_table(Warehouse.under(spark, args.out).landing)
    )
    summary_df.orderBy("dt", "news_type", ascending=False).show(_MAX_DISPLAY_ROWS)


def _run_rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank each company's records, reading and writing CSV."""
    options = {"single_file": not args.many_files, "parse_dates": args.parse_dates}
    rank_csv(spark, args.source, args.target, **options)


def _run_tokenize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split text files into one token per line."""
    tokenize_files(spark, args.source, args.target, args.files, args.delimiters)


def _run_pull(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the event table from the source database."""
    copy_source_events(spark, args.database, args.target)


def _run_partitions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the date partitions of input tables and show the latest ones."""
    paths = {name: table_path(args.data, name) for name in args.tables}
    tables = {
        name: DatePartitionedTable(
            spark, path, INPUT_TABLES[name], resolve_catalog_name(spark, name, path)
        )
        for name, path in paths.items()
    }
    catalog_partitions(tables).orderBy("dt", ascending=False).show(_MAX_DISPLAY_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="noticemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--catalog", help="keep registered tables in: hive, or a local folder"
        )
        return subparser

    data_kwargs = {
        "required": True,
        "help": "folder of the input tables, or catalog:DATABASE",
    }
    run_date_kwargs = {"type": date.fromisoformat, "help": "as yyyyMMdd or yyyy-MM-dd"}
    database_kwargs = {
        "type": SourceDatabase.from_file,
        "help": "JSON file with the JDBC connection",
    }
    many_files_kwargs = {
        "action": "store_true",
        "help": "leave the CSV as one file per task",
    }
    target_kwargs = {"help": "output folder; it must not exist yet"}

    subparsers.add_parser("list", help="List the jobs that run takes.")

    run = add_command("run", _run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", **data_kwargs)
    run.add_argument(
        "--out", dest="out_dir", help="folder for what the job stores between runs"
    )
    run.add_argument("--run-date", **run_date_kwargs)
    run.add_argument(
        "--every", help="keep a stream running at an interval such as '5 minutes'"
    )
    run.add_argument("--database", **database_kwargs)
    run.add_argument("--save", help="write the result as Parquet into this new folder")

    daily = add_command("daily", _run_daily)
    daily.add_argument("--run-date", required=True, **run_date_kwargs)
    daily.add_argument("--data", **data_kwargs)
    daily.add_argument(
        "--out", required=True, help="folder of the landing, result and exports"
    )
    daily.add_argument("--database", **database_kwargs)
    daily.add_argument("--many-files", **many_files_kwargs)
    daily.add_argument(
        "--listing-labels", action="store_true", help="label the CSV like the table"
    )

    ingest = add_command("ingest", _run_ingest)
    ingest.add_argument("--run-date", required=True, **run_date_kwargs)
    ingest.add_argument("--database", required=True, **database_kwargs)
    ingest.add_argument("--out", required=True, help="folder that holds the landing")

    publish = add_command("publish", _publish)
    publish.add_argument("--out", required=True, help="folder that holds the landing")

    rank = add_command("rank", _run_rank)
    rank.add_argument("source", help="headered CSV file or folder")
    rank.add_argument("target", **target_kwargs)
    rank.add_argument("--many-files", **many_files_kwargs)
    rank.add_argument(
        "--parse-dates", action="store_true", help="compare dates, not their text"
    )

    tokenize = add_command("tokenize", _run_tokenize)
    tokenize.add_argument("source", help="UTF-8 text file or folder")
    tokenize.add_argument("target", **target_kwargs)
    tokenize.add_argument("--files", type=int, default=5, help="number of output files")
    tokenize.add_argument(
        "--delimiters", default=PHRASE_DELIMITERS, help="characters to split at"
    )

    pull = add_command("pull", _run_pull)
    pull.add_argument("target", help="folder of the copy")
    pull.add_argument("--database", required=True, **database_kwargs)

    partitions = add_command("partitions", _run_partitions)
    partitioned_tables = [
        name for name, schema in INPUT_TABLES.items() if "dt" in schema.names
    ]
    partitions.add_argument("tables", nargs="+", choices=partitioned_tables)
    partitions.add_argument("--data", required=True, help="folder of the input tables")
    return parser


def _check_job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> None:
    job_params = inspect.signature(JOBS[args.job]).parameters
    for name, flag in _JOB_OPTIONS.items():
        if getattr(args, name) and name not in job_params:
            parser.error(f"{args.job} does not take {flag}")
    if "run_date" in job_params and not args.run_date:
        parser.error(f"{args.job} needs --run-date")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command and clean up its scratch directories."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run":
        _check_job_options(parser, args)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("noticemill").setLevel(logging.INFO)
    catalog_conf = persistent_catalog_settings(args.catalog) if args.catalog else {}
    spark = build_session(f"noticemill {args.command}", catalog_conf)
    if catalog_conf and not CATALOG_DATABASE.of(spark):
        spark.conf.set(CATALOG_DATABASE.key, "noticemill")
    with scratch_scope(spark):
        args.action(spark, args)

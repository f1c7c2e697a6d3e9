"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tallyhouse.catalog import JOBS, Job
from tallyhouse.session import start_session
from tallyhouse.sources.database import Database
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Source
from tallyhouse.sources.vocabulary import build_default_vocabulary
from tallyhouse.streaming.feeds import StreamTrigger


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Jobs on staff and order tables."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list all jobs").set_defaults(command=_list_jobs)

    describe = commands.add_parser(
        "describe", help="show what a job does and its options"
    )
    describe.set_defaults(command=_describe_job)
    describe.add_argument("job", choices=JOBS, metavar="JOB")

    tables = commands.add_parser(
        "tables", help="show in which folders a store's tables lie"
    )
    tables.set_defaults(command=_show_tables)
    tables.add_argument("store")
    tables.add_argument(
        "--superseded",
        action="store_true",
        help="show the folders that are no longer used instead",
    )

    run = commands.add_parser("run", help="run a job")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    source_group = run.add_mutually_exclusive_group()
    source_group.add_argument(
        "--folder", help="read the tables from a folder of <table>.parquet"
    )
    source_group.add_argument(
        "--store", help="read the tables from a store that another job published"
    )
    run.add_argument(
        "--jdbc-url",
        help="the job's database if it takes one, or else where to read the tables",
    )
    run.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file of JDBC options, such as the login",
    )
    run.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="the most at one time",
    )
    run.add_argument("--target", help="the store that the job writes")
    run.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option",
    )
    run.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )
    run.add_argument("--master", help="the Spark master, unless spark-submit sets it")
    return parser


def _get_job_defaults(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _build_database(args: argparse.Namespace) -> Database:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return Database(args.jdbc_url, properties, args.connections)


def _parse_job_options(args: argparse.Namespace) -> dict[str, Any]:
    options = dict(args.set)
    if args.target:
        options["target"] = args.target
    if args.every:
        options["pace"] = StreamTrigger(every=args.every)
    if args.jdbc_url and "database" in _get_job_defaults(JOBS[args.job]):
        options["database"] = _build_database(args)
    return options


class _PlaceholderSource(dict):
    """Fallback when no source is specified. Sufficient for jobs that generate data or take input files."""

    def __missing__(self, table: str):
        raise SystemExit(
            f"This job reads {table}: name a source with --folder, --store or --jdbc-url."
        )


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.folder:
        return args.folder
    if args.store:
        return Store(spark, args.store).current()
    return (
        _build_database(args)
        if args.jdbc_url
        else _PlaceholderSource(build_default_vocabulary(spark))
    )


def _list_jobs(_args: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(args: argparse.Namespace) -> None:
    print(inspect.getdoc(JOBS[args.job]))
    for name, default in _get_job_defaults(JOBS[args.job]).items():
        print(f"  {name} = {default!r}")


def _show_tables(args: argparse.Namespace) -> None:
    store = Store(start_session(), args.store)
    if args.superseded:
        lines = store.superseded_folders()
    else:
        snapshot = store.current()
        lines = [
            f"{name}\t{folder}"
            for name in snapshot
            for folder in snapshot.folders(name)
        ]
    for line in lines:
        print(line)


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    options = _parse_job_options(args)
    if unknown := sorted(options.keys() - _get_job_defaults(job).keys()):
        raise SystemExit(f"{args.job} does not take: {', '.join(unknown)}")
    if "folder" in inspect.signature(job).parameters and not args.folder:
        raise SystemExit(f"{args.job} is a stream and needs --folder.")
    spark = start_session(args.master)
    result_df = job(spark, _resolve_source(spark, args), **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    args.command(args)

"""Command-line interface. Each catalog function is a subcommand with options derived from its signature."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.catalog import CHECKS, DEFAULT_DAYS, JOBS, PLANS
from footfall.jobs.extract import open_snapshot
from footfall.models.fitting import load_model
from footfall.periods import Period, parse_date
from footfall.rules import CORRECTIONS, NON_SHOP_IDS, Correction, Rules
from footfall.session import get_or_create_session, tune_shuffle_partitions
from footfall.sinks.archive import Archive, Shelf
from footfall.sinks.files import Location
from footfall.sinks.formats import FORMATS
from footfall.sinks.store import Dataset, Store
from footfall.sources.database import Database
from footfall.sources.feeds import Feeds
from footfall.sources.tables import Tables

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 2 for invalid options (before Spark starts), 1 for invalid or missing input."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        values = _validate_options(options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        _run(get_or_create_session(f"footfall {options.command}"), options, values)
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    log.info("%s succeeded at %s", options.command, f"{datetime.now():%F %T}")
    return 0


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per catalog function."""
    parser = ArgumentParser(
        prog="footfall",
        description="Reports and data jobs of a mall loyalty programme.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for function in (*JOBS, *PLANS):
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            function.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
    return parser


def _add_options(parser: ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    param_names = parameters.keys()
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", metavar="FOLDER", help="folder with a NAME.parquet for each table"
    )
    if "feeds" not in param_names:
        source_group.add_argument(
            "--database",
            metavar="FILE",
            help="JSON file with the url and properties of a database",
        )
        source_group.add_argument(
            "--snapshot",
            nargs=2,
            metavar=("FOLDER", "DATE"),
            help="output of extract_snapshot",
        )
    parser.add_argument("--output", metavar="FOLDER", required=True)
    if param_names & {"end", "period", "weeks", "as_of"}:
        parser.add_argument(
            "--end",
            metavar="DATE",
            help="the first day that no longer counts (default: today)",
        )
    if param_names & {"days", "period"}:
        days = DEFAULT_DAYS.get(function, 7)
        parser.add_argument(
            "--days",
            type=int,
            default=days,
            help=f"length of the period (default: {days})",
        )
    if "weeks" in param_names:
        weeks = None if parameters["weeks"].default is None else 1
        help_text = (
            f"number of weeks before the end (default: {weeks or 'all history'})"
        )
        parser.add_argument("--weeks", type=int, default=weeks, help=help_text)
    if param_names & {"run_date", "snapshot_date"}:
        parser.add_argument(
            "--run-date",
            metavar="DATE",
            help="date to file the output under (default: today)",
        )
    if "cutoffs" in param_names:
        parser.add_argument(
            "--cutoffs",
            nargs="+",
            metavar="DATE",
            required=True,
            help="ends of all loads so far",
        )
    if "model" in param_names:
        parser.add_argument(
            "--model",
            metavar="FOLDER",
            required=True,
            help="output of the run that trained it",
        )
    if "register" in param_names:
        parser.add_argument(
            "--register",
            metavar="FOLDER",
            help="buyer register to keep up and to count from",
        )
    if "ledger" in param_names:
        parser.add_argument(
            "--ledger",
            metavar="FOLDER",
            help="spend ledger to keep up and to report tenants from",
        )
    if "rules" in param_names:
        parser.add_argument(
            "--locale",
            help="order mall names as this locale does, for example zh for pinyin",
        )
        parser.add_argument(
            "--non-shops",
            nargs="*",
            type=int,
            metavar="ID",
            help=f"(default: {NON_SHOP_IDS})",
        )
        parser.add_argument(
            "--correction",
            nargs=3,
            action="append",
            metavar=("SHOP", "START", "END"),
            help="count frozen members' sales there in the tenants' history, besides the standing correction",
        )
    if "file_format" in param_names or function in PLANS:
        parser.add_argument("--format", choices=FORMATS, default="parquet")
    if "feeds" in param_names:
        parser.add_argument(
            "--files-per-batch", type=int, default=Feeds.files_per_batch
        )
        parser.add_argument(
            "--poll-every",
            metavar="INTERVAL",
            help="keep running, for example '5 minutes'",
        )
    for name, parameter in parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is False:
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, (int, float)) and name != "days":
            parser.add_argument(
                flag, type=type(default), default=default, help=f"(default: {default})"
            )


def _validate_options(options: Namespace) -> dict[str, object]:
    """Parse options into keyword arguments. Today's date is read once, so it stays consistent across midnight."""
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    today = date.today()
    end = parse_date(provided.get("end", today))
    run_date = parse_date(provided.get("run_date", today))
    corrections = [
        Correction(int(shop_id), Period.between(*bounds))
        for shop_id, *bounds in provided.get("correction", [])
    ]
    return provided | {
        "end": end,
        "as_of": end,
        "period": Period.ending(end, provided.get("days", 7)),
        "weeks": (
            Period.ending(end, 7 * provided["weeks"]) if "weeks" in provided else None
        ),
        "run_date": run_date,
        "snapshot_date": run_date,
        "cutoffs": [parse_date(cutoff) for cutoff in provided.get("cutoffs", [])],
        "rules": Rules(
            provided.get("non_shops", NON_SHOP_IDS),
            [*CORRECTIONS, *corrections],
            locale=provided.get("locale"),
        ),
        "file_format": FORMATS[provided.get("format", "parquet")],
    }


def _run(spark: SparkSession, options: Namespace, values: dict[str, object]) -> None:
    tables = _open_tables(spark, values)
    factories = {
        "tables": lambda: tables,
        "lines": lambda: tables["till_lines"],
        "changes": lambda: tables["member_changes"],
        "feeds": lambda: Feeds(
            spark, options.source, options.files_per_batch, options.poll_every
        ),
        "store": lambda: Store(spark, options.output),
        "register": lambda: (
            Store(spark, options.register) if options.register else None
        ),
        "ledger": lambda: Store(spark, options.ledger) if options.ledger else None,
        "model": lambda: load_model(Store(spark, options.model)),
        "archive": lambda: Archive(spark, options.output),
        "shelf": lambda: Shelf(spark, options.output),
    }

    def invoke(function: Callable) -> object:
        param_names = inspect.signature(function).parameters.keys() & (
            factories | values
        )
        return function(
            **{
                name: factories[name]() if name in factories else values[name]
                for name in param_names
            }
        )

    result = invoke(options.function)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif options.function in PLANS:
        store = Shelf(spark, options.output)
        dataset = Dataset(options.command, file_format=values["file_format"])
        with store.revise() as revision:
            revision.replace(dataset, result)
        log.info(
            "Stored %s; %s leads to its files",
            options.command,
            store.pointer(dataset.name).path,
        )
    if options.function in CHECKS:
        invoke(CHECKS[options.function])


def _open_tables(spark: SparkSession, values: dict) -> Tables:
    if "database" in values:
        return Database(
            **json.loads(Path(values["database"]).read_text(encoding="utf-8"))
        ).tables(spark)
    folder, snapshot_date = values.get("snapshot") or (values["source"], None)
    tune_shuffle_partitions(
        spark,
        Location(
            spark,
            (
                f"{folder}/snapshot_date={parse_date(snapshot_date)}"
                if snapshot_date
                else folder
            ),
        ).size(),
    )
    return (
        open_snapshot(spark, folder, parse_date(snapshot_date))
        if snapshot_date
        else Tables.from_folder(spark, folder)
    )

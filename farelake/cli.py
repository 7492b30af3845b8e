"""Command-line interface. Run `python -m farelake --help` for usage."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from farelake import queries
from farelake.lake import Lake
from farelake.operators.conform import UnfitSourceError
from farelake.operators.expectations import RuleViolationError
from farelake.operators.rules import Action, QualityRules, Rule
from farelake.periods import DEFAULT_WINDOW, Period, TimeRange
from farelake.plans import bronze, layout, load, quality, restate, silver
from farelake.plans.fleets import build_fleets, fleet_table
from farelake.plans.reports import MONTH_REPORTS, TABLE_REPORTS
from farelake.plans.summaries import SUMMARIES
from farelake.queries.inputs import drop_temp_lakes
from farelake.schema import FLEET_TIME_COLUMNS
from farelake.session import (
    ensure_local_checkpoint_dir,
    session_builder,
    configure_shuffle_partitions,
)
from farelake.sources.catalog import WrongFormatError
from farelake.sources.storage import Location
from farelake.sources.table import RewritePendingError, TableNotBuiltError
from farelake.streaming import monitor
from farelake.streaming.landing import watch_landing_zone
from farelake.streaming.runner import read_bronze_stream
from farelake.streaming.trips import follow_bronze, follow_corrections

Query = Callable[[SparkSession, str], DataFrame]

STREAM_JOBS = {
    "trips": follow_bronze,
    "corrections": follow_corrections,
    "outcomes": monitor.count_outcomes,
    "rejects": monitor.quarantine_rejects,
}

# Estimating input size requires a full file listing, which these commands and reports can skip.
_LOW_SHUFFLE_COMMANDS = {
    *("land", "bronze", "reload", "reopen", "watch", "compact", "cluster", "extract"),
    *("monthly", "hourly", "fleet-hourly", "profile", "load-status", "load-alerts"),
}

_EXPECTED_ERRORS = (
    FileNotFoundError,
    RewritePendingError,
    RuleViolationError,
    TableNotBuiltError,
    UnfitSourceError,
    WrongFormatError,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        docstrings = {
            name: inspect.getdoc(query) for name, query in get_builtin_queries().items()
        }
        print(
            "\n".join(
                f"{name}: {doc.splitlines()[0]}" for name, doc in docstrings.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    lake = _create_lake(session_builder().getOrCreate(), args)
    ensure_local_checkpoint_dir(lake.spark)
    if (
        args.name if args.command == "report" else args.command
    ) not in _LOW_SHUFFLE_COMMANDS:
        configure_shuffle_partitions(lake.spark, _estimate_input_bytes(lake, args))
    try:
        _run_command(lake, args)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(str(error)) from error


def get_builtin_queries() -> dict[str, Query]:
    """Return the public job and report functions in `farelake.queries`, keyed by name."""
    module_names = {info.name for info in pkgutil.iter_modules(queries.__path__)} - {
        "inputs"
    }
    modules = [
        import_module(f"{queries.__name__}.{module_name}")
        for module_name in sorted(module_names)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    rules = [
        Rule(*rule, action)
        for action in get_args(Action)
        for rule in getattr(args, action)
    ]
    return Lake(
        spark,
        landing_path=args.landing,
        bronze_table=args.bronze or f"bronze.{args.fleet}_tripdata",
        silver_table=args.silver or f"consumo.{args.fleet}_tripdata",
        storage_format=args.format,
        rules=QualityRules(TimeRange.months(*args.window)).plus(*rules),
        fleet=args.fleet,
        summaries=tuple(SUMMARIES[name] for name in args.summary),
        zones_table=args.zones,
        location=args.location,
    )


def _estimate_input_bytes(lake: Lake, args: argparse.Namespace) -> int:
    """Return an approximate upper bound on the number of bytes the command will read."""
    input_dir = args.data_dir if args.command == "run" else args.landing
    if input_dir:
        return Location(lake.spark, input_dir).size()
    return lake.bronze.location().size() if lake.bronze.exists() else 0


def _run_command(lake: Lake, args: argparse.Namespace) -> None:
    match args.command:
        case "land":
            months = args.months or lake.rules.window.periods
            _print_months("Landed", lake.landing.land(args.source, months))
        case "load":
            print(load.load_everything(lake))
        case "bronze":
            print(f"{bronze.build_bronze(lake)} rows read")
        case "reload":
            print(f"{bronze.load_periods(lake, args.months, args.evolve)} rows read")
        case "silver":
            build = (
                quality.build_with_quarantine
                if args.quarantine
                else silver.build_silver
            )
            print(build(lake))
        case "check":
            published = quality.validate_and_build(lake)
            _write_or_show(quality.expectation_results_table(lake).read(), args)
            if not published:
                raise SystemExit("Nothing was published")
        case "fleets":
            build_fleets(lake, {lake.fleet: lake.bronze.read()})
            print(f"Published {lake.fleet} in {fleet_table(lake).name}")
        case "reopen":
            lake.reopen()
            print(f"Registered {lake.bronze_table} and {lake.silver_table}")
        case "backfill":
            _print_months(
                "Loaded", load.backfill(lake, args.months or lake.landing.periods())
            )
        case "increment":
            _print_months("Loaded", load.load_newest_period(lake))
        case "watch":
            watch_landing_zone(lake, args.checkpoint, args.every).awaitTermination()
        case "follow":
            stream_df = read_bronze_stream(lake.spark, args.path)
            STREAM_JOBS[args.job](
                lake, stream_df, args.checkpoint, args.every
            ).awaitTermination()
        case "reprocess":
            silver.rebuild_months(lake, args.months)
            _print_months("Rebuilt", args.months)
        case "align":
            _print_months("Added or dropped", silver.align_with_window(lake))
        case "republish":
            _print_months("Rebuilt", restate.refresh_republished(lake, args.month))
        case "reissue":
            _print_months(
                "Rebuilt",
                restate.apply_reissues(lake, lake.spark.read.parquet(args.path)),
            )
        case "tidy":
            _print_months("Rebuilt", restate.drop_superseded_loads(lake))
        case "undo":
            _print_months("Rebuilt", restate.roll_back_loads(lake, args.since))
        case "merge":
            _print_months(
                "Rewrote",
                silver.merge_corrections(lake, lake.spark.read.parquet(args.path)),
            )
        case "compact":
            _print_months("Compacted", layout.compact(lake, args.file_mb << 20))
        case "cluster":
            _print_months(
                "Clustered",
                layout.cluster(lake, args.months or None, args.file_mb << 20),
            )
        case "report" if args.name in MONTH_REPORTS:
            month = args.month or lake.rules.window.periods[-1]
            _write_or_show(MONTH_REPORTS[args.name](lake, month), args)
        case "report":
            _write_or_show(TABLE_REPORTS[args.name](lake), args)
        case "extract":
            _write_or_show(
                silver.read_pickup_range(lake, TimeRange(args.start, args.end)), args
            )
        case "run":
            try:
                _write_or_show(
                    get_builtin_queries()[args.name](lake.spark, args.data_dir), args
                )
            finally:
                drop_temp_lakes(lake.spark)


def _print_months(action: str, months: Iterable[Period]) -> None:
    print(action, ", ".join(map(str, months)) or "nothing")


def _write_or_show(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "farelake", description="Load and report on taxi trips."
    )
    _add_settings(parser.add_argument)
    add_parser = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    ).add_parser
    _add_load_commands(add_parser)
    _add_maintenance_commands(add_parser)
    _add_report_commands(add_parser)
    return parser


_MONTH_ARG_OPTIONS = {"type": Period.parse, "metavar": "YYYY-MM"}


def _add_settings(add_option: Callable[..., object]) -> None:
    add_option(
        "--landing", metavar="PATH", help="root of the year=YYYY/month=MM folders"
    )
    add_option(
        "--fleet",
        choices=FLEET_TIME_COLUMNS,
        default=Lake.fleet,
        help="default: %(default)s",
    )
    add_option("--bronze", metavar="TABLE", help="default: bronze.FLEET_tripdata")
    add_option("--silver", metavar="TABLE", help="default: consumo.FLEET_tripdata")
    add_option(
        "--zones",
        metavar="TABLE",
        default=Lake.zones_table,
        help="default: %(default)s",
    )
    add_option(
        "--format",
        default=Lake.storage_format,
        help="of both tables; default: %(default)s",
    )
    add_option(
        "--location",
        metavar="PATH",
        help="of the tables' folders; default: the warehouse",
    )
    window = DEFAULT_WINDOW.periods[0], DEFAULT_WINDOW.periods[-1]
    add_option(
        "--window",
        nargs=2,
        default=window,
        help="first and last pickup month kept",
        **_MONTH_ARG_OPTIONS,
    )
    rule_options = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "SQL"),
    }
    add_option(
        "--warn",
        help="a rule: count the bronze rows that meet the condition",
        **rule_options,
    )
    add_option("--drop", help="a rule: leave such rows out", **rule_options)
    add_option(
        "--fail", help="a rule: publish nothing if there is such a row", **rule_options
    )
    add_option(
        "--summary",
        choices=SUMMARIES,
        action="append",
        default=[],
        help="one to keep current",
    )


def _add_load_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    land = add_parser("land", help="copy published months into the landing zone")
    land.add_argument("source", help="a path with {year} and {month:02d} in it")
    land.add_argument(
        "months", nargs="*", help="default: those of --window", **_MONTH_ARG_OPTIONS
    )
    add_parser("load", help="rebuild bronze and then the consumption table")
    add_parser("bronze", help="rebuild bronze from the landing zone")
    reload = add_parser("reload", help="load some periods into bronze again")
    reload.add_argument("months", nargs="+", **_MONTH_ARG_OPTIONS)
    reload.add_argument(
        "--evolve", action="store_true", help="keep columns that bronze lacks"
    )
    rebuild = add_parser("silver", help="rebuild the consumption table from bronze")
    rebuild.add_argument(
        "--quarantine", action="store_true", help="keep the rejected rows"
    )
    _add_output_options(
        add_parser(
            "check", help="like silver, but count and show every rule's violations"
        )
    )
    add_parser("fleets", help="publish this fleet's trips in the table of all fleets")
    add_parser(
        "reopen",
        help="register both stored tables in a catalog that does not know them",
    )
    backfill = add_parser(
        "backfill", help="load the periods that are not finished yet, one by one"
    )
    backfill.add_argument(
        "months", nargs="*", help="default: all that have landed", **_MONTH_ARG_OPTIONS
    )
    add_parser("increment", help="load the newest landed period, if it is new")

    watch = add_parser("watch", help="stream new landing files into bronze")
    follow = add_parser("follow", help="run a job on a stream of bronze rows")
    follow.add_argument("job", choices=STREAM_JOBS)
    follow.add_argument("path", help="the folder in which their parquet files appear")
    for subparser in (watch, follow):
        subparser.add_argument(
            "checkpoint", help="a shared folder for the stream's progress"
        )
        subparser.add_argument(
            "--every", help="such as '10 minutes'; default: stop when caught up"
        )


def _add_maintenance_commands(
    add_parser: Callable[..., argparse.ArgumentParser],
) -> None:
    reprocess = add_parser("reprocess", help="rebuild pickup months from bronze")
    reprocess.add_argument("months", nargs="+", **_MONTH_ARG_OPTIONS)
    add_parser("align", help="add and drop pickup months after --window has moved")
    republish = add_parser(
        "republish", help="replace a period by what --landing holds for it"
    )
    republish.add_argument("month", **_MONTH_ARG_OPTIONS)
    reissue = add_parser("reissue", help="replace files by their newest issues")
    reissue.add_argument("path", help="parquet files with the reissued bronze rows")
    add_parser("tidy", help="keep only the last load of each file")
    undo = add_parser("undo", help="take out the rows that were loaded from a time on")
    undo.add_argument(
        "since", type=datetime.fromisoformat, help="an ingestion time, in UTC"
    )
    merge = add_parser("merge", help="upsert corrected trips by trip key")
    merge.add_argument("path", help="parquet files with the corrected bronze rows")

    compact = add_parser("compact", help="merge small files")
    cluster = add_parser("cluster", help="arrange files by pickup time and zone")
    cluster.add_argument("months", nargs="*", help="default: all", **_MONTH_ARG_OPTIONS)
    for subparser in (compact, cluster):
        subparser.add_argument(
            "--file-mb", type=int, default=layout.DEFAULT_FILE_BYTES >> 20
        )


def _add_report_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    report_names = [*TABLE_REPORTS, *MONTH_REPORTS]
    report = add_parser("report", help="a report on the stored tables")
    report.add_argument(
        "name", choices=report_names, metavar="NAME", help="%(choices)s"
    )
    report.add_argument(
        "--month",
        help="if it is about one; default: the window's last",
        **_MONTH_ARG_OPTIONS,
    )
    _add_output_options(report)
    extract = add_parser(
        "extract", help="the trips picked up from one time until before another"
    )
    for bound in ("start", "end"):
        extract.add_argument(bound, type=datetime.fromisoformat)
    _add_output_options(extract)
    add_parser("list", help="the ready-made queries, and what each does")
    run = add_parser("run", help="a ready-made query over a folder of parquet tables")
    run.add_argument(
        "name", choices=get_builtin_queries(), metavar="NAME", help="see list"
    )
    run.add_argument("data_dir")
    _add_output_options(run)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=100, help="to print; default: %(default)s"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="a new folder for the whole result"
    )

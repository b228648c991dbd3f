"""Run queries and jobs on a data directory, import input data, and maintain stored tables."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden import __version__
from changewarden.entry_points import (
    group_entry_points_by_package,
    discover_entry_points,
    is_job,
    parameters,
    get_description,
)
from changewarden.errors import UsageError
from changewarden.plans.logs.events import LEVELS
from changewarden.plans.runs.statuses import (
    ABORTED,
    EXIT_CODES,
    FAILED,
    PASSED,
    USAGE_ERROR,
)
from changewarden.plans.runs.validation import validate_runs
from changewarden.session import build_session
from changewarden.sources.estate import Estate
from changewarden.sources.folder_tables import IMPORTABLE_TABLES, import_folders
from changewarden.storage.tables import Table, resolve_output_folder
from changewarden.streaming.runner import Pace


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


# Job parameters exposed as CLI options for the jobs that accept them.
_OPTIONS = {
    "days_per_batch": {"type": _positive, "help": "how many days to merge at a time"},
    "log_level": {
        "type": str.upper,
        "choices": LEVELS,
        "help": "threshold of the quiet sink",
    },
    "train_before": {
        "metavar": "TIME",
        "help": "runs that started earlier train the model",
    },
}


def _add_print_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=_positive, default=20, help="how many rows to print"
    )
    parser.add_argument(
        "--json", action="store_true", help="print whole rows as JSON Lines"
    )


def _add_entry_point_command(subparsers, name: str, function: Callable) -> None:
    parser = subparsers.add_parser(
        name, description=inspect.getdoc(function).replace("``", "")
    )
    parser.set_defaults(action=_run, function=function, strict=False)
    parser.add_argument(
        "--input", required=True, metavar="DIR", help="the folder to read"
    )
    parser.add_argument(
        "--output",
        required=is_job(function),
        metavar="DIR",
        help="the folder for the tables",
    )
    _add_print_options(parser)
    for option in _OPTIONS.keys() & parameters(function):
        flag = "--" + option.replace("_", "-")
        parser.add_argument(flag, default=argparse.SUPPRESS, **_OPTIONS[option])
    if "pace" in parameters(function):
        parser.add_argument(
            "--files-per-batch", type=_positive, help="limit the size of batches"
        )
        parser.add_argument(
            "--poll-seconds", type=_positive, help="keep waiting for new files"
        )
    if function is validate_runs:
        parser.add_argument(
            "--strict", action="store_true", help="exit with 1 if any run fails"
        )


def _add_maintenance_commands(subparsers) -> None:
    subparsers.add_parser(
        "list", help="name the queries and jobs, which are commands too"
    )

    import_cmd = subparsers.add_parser(
        "import", help="load folder trees into an input table"
    )
    import_cmd.add_argument(
        "table", choices=IMPORTABLE_TABLES, help="the table to fill"
    )
    import_cmd.add_argument(
        "--root", required=True, metavar="DIR", help="holds one folder per id"
    )
    import_cmd.add_argument(
        "--into", required=True, metavar="DIR", help="the data folder"
    )
    import_cmd.add_argument(
        "--file", metavar="PATH", help="each run's rule report, log or archive"
    )
    import_cmd.add_argument(
        "--append", action="store_true", help="add to the table if it exists"
    )
    import_cmd.set_defaults(action=_import)

    show_cmd = subparsers.add_parser(
        "show", help="print the first rows of a stored table"
    )
    show_cmd.add_argument("table", help="the table's folder")
    _add_print_options(show_cmd)
    show_cmd.set_defaults(action=_show)

    compact_cmd = subparsers.add_parser(
        "compact", help="merge a table's commits; list the spare folders"
    )
    compact_cmd.add_argument("table", help="the table's folder")
    compact_cmd.set_defaults(action=_compact)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and job, plus table maintenance commands."""
    parser = argparse.ArgumentParser(prog="changewarden", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    _add_maintenance_commands(subparsers)
    for name, function in discover_entry_points().items():
        _add_entry_point_command(subparsers, name, function)
    return parser


def _print_rows(df: DataFrame, args: argparse.Namespace) -> None:
    if args.json:
        for (line,) in df.select(F.to_json(F.struct("*"))).take(args.rows):
            print(line)
    else:
        df.show(args.rows, truncate=60)


def _call_entry_point(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    catalog = Estate(spark, args.input)
    catalog.require(*catalog.present_tables())
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if "pace" in parameters(args.function):
        options["pace"] = Pace(args.files_per_batch, args.poll_seconds)
    if is_job(args.function):
        return args.function(spark, args.input, args.output, **options)
    result_df = args.function(spark, args.input, **options)
    if args.output:
        return (
            Table(resolve_output_folder(spark, args.output) / args.command)
            .replace(result_df)
            .read()
        )
    return result_df


def _run(spark: SparkSession, args: argparse.Namespace) -> str:
    result_df = _call_entry_point(spark, args)
    _print_rows(result_df, args)
    has_failures = (
        args.strict and not result_df.filter(F.col("status") != PASSED).isEmpty()
    )
    return FAILED if has_failures else PASSED


def _import(spark: SparkSession, args: argparse.Namespace) -> str:
    import_folders(
        Estate(spark, args.into), args.table, args.root, args.file, args.append
    )
    return PASSED


def _show(spark: SparkSession, args: argparse.Namespace) -> str:
    _print_rows(Table.open(spark, args.table).read(), args)
    return PASSED


def _compact(spark: SparkSession, args: argparse.Namespace) -> str:
    print(*Table.open(spark, args.table).compact(), sep="\n")
    return PASSED


def _list_entry_points() -> str:
    for package, functions in group_entry_points_by_package().items():
        print(f"{package}:")
        for function in functions:
            print(f"  {function.__name__:28}{get_description(function)}")
    return PASSED


def _start_session(master: str | None) -> SparkSession:
    spark = build_session(master)
    # Restore the default SIGINT handler. PySpark's handler calls the JVM over a connection that
    # is already awaiting a response, which turns an interrupt into a protocol error.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    return spark


def _execute(args: argparse.Namespace) -> str:
    if args.command == "list":
        return _list_entry_points()
    return args.action(
        SparkSession.getActiveSession() or _start_session(args.master), args
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 2 on a usage error and 130 when interrupted."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("changewarden").setLevel(logging.INFO)
    try:
        status = _execute(args)
    except UsageError as error:
        print(f"changewarden: {error}", file=sys.stderr)
        status = USAGE_ERROR
    except KeyboardInterrupt:
        status = ABORTED
    return EXIT_CODES[status]

"""The ``tallybox`` CLI: one subcommand per job, plus ``query`` for the predefined queries."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallybox.cli.commands import COMMANDS
from tallybox.cli.inputs import TABLE_OPTIONS, Inputs, UsageError
from tallybox.functions.sql_text import TableNameError
from tallybox.jobs.registry import AppendOnlyError
from tallybox.operators.adhoc import MediumEquationError
from tallybox.sources.stored import ConcurrentWriteError
from tallybox.sources.tables import CATALOG_PREFIX

# User-correctable errors, reported without a traceback.
_REPORTED_ERRORS = (
    AnalysisException,
    AppendOnlyError,
    ConcurrentWriteError,
    FileNotFoundError,
    MediumEquationError,
    TableNameError,
    UsageError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    try:
        result_df = options.run(Inputs(options), options)
        if result_df is not None:
            _output_result(result_df, options)
    except _REPORTED_ERRORS as error:
        print(f"tallybox: {error}", file=sys.stderr)
        return 1
    return 0


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save.startswith(CATALOG_PREFIX):
        df.write.saveAsTable(options.save.removeprefix(CATALOG_PREFIX), options.format)
    elif options.save:
        df.write.save(options.save, options.format)
    elif options.rows:
        df.show(options.rows, truncate=options.width)


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    input_group = parser.add_argument_group(
        "inputs", "A TABLE is a Parquet path, the output of a job, or table:NAME."
    )
    input_group.add_argument(
        "--data",
        metavar="FOLDER",
        help="holds <name>.parquet for each table that is not given",
    )
    for table, option in TABLE_OPTIONS.items():
        input_group.add_argument(
            option, dest=table, metavar="TABLE", help=f"in the place of {table}.parquet"
        )
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--save",
        default="",
        metavar="TARGET",
        help="write all rows to a new folder or table:NAME",
    )
    result_group.add_argument(
        "--format",
        choices=["parquet", "orc", "json"],
        default="parquet",
        help="of the saved files",
    )
    result_group.add_argument(
        "--rows", type=int, default=20, help="how many rows to show (default: 20)"
    )
    result_group.add_argument(
        "--width",
        type=int,
        default=60,
        help="how much of a value to show, 0 for all (default: 60)",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallybox", description="Box-code aggregates for statistical reporting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    common_parser = _build_common_parser()
    for handler, arguments in COMMANDS.items():
        description = inspect.getdoc(handler)
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        for arg_name, kwargs in arguments:
            subparser.add_argument(arg_name, **kwargs)
        subparser.set_defaults(run=handler)
    return parser

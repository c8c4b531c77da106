"""Command-line interface. Each entry point is a subcommand, with its keyword parameters exposed as options."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from bankspark.catalog import EntryPoint, entry_points
from bankspark.session import build_session
from bankspark.streaming.feeds import TriggerConfig
from bankspark.views import run_sql


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a number: {text!r}") from None


_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    Decimal: _parse_decimal,
    int: int,
    int | None: int,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, then write its result to ``--output`` or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    entry_point = options.pop("entry_point")
    output_path = options.pop("output")
    file_format = options.pop("format")
    if trigger_options := {
        name: options.pop(name)
        for name in ("files_per_batch", "every")
        if name in options
    }:
        options["pace"] = TriggerConfig(**trigger_options)
    _show_or_write(
        entry_point(spark or build_session(), **options), output_path, file_format
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving help text from entry point docstrings and option types from annotations."""
    parser = argparse.ArgumentParser(
        prog="bankspark", description="Reports and jobs for a bank's card business."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, entry_point in {"sql": run_sql, **entry_points()}.items():
        description = inspect.getdoc(entry_point).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(entry_point=entry_point)
        subparser.add_argument("source", help="a folder of extracts, or a warehouse")
        subparser.add_argument(
            "--output", default=None, help="a new folder for the result"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
        )
        if entry_point is run_sql:
            subparser.add_argument("statement")
            subparser.add_argument("--as-of", type=date.fromisoformat)
        else:
            _add_options(subparser, entry_point)
    return parser


def _add_options(subparser: argparse.ArgumentParser, entry_point: EntryPoint) -> None:
    _, _, *parameters = inspect.signature(entry_point).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.name == "target":
            subparser.add_argument(
                option,
                help="the folder to keep the changes in; without it the run is only a trial",
            )
        elif parameter.annotation is TriggerConfig:
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help=f"default: {TriggerConfig.files_per_batch}",
            )
            subparser.add_argument(
                "--every",
                help="keep running, with a batch at this interval, such as '1 minute'",
            )
        elif parameter.annotation is bool:
            subparser.add_argument(option, action="store_true")
        else:
            subparser.add_argument(
                option,
                type=_ARGUMENT_PARSERS[parameter.annotation],
                help=f"default: {parameter.default}",
            )


def _show_or_write(df: DataFrame, output_path: str | None, file_format: str) -> None:
    if output_path is None:
        df.show(truncate=False)
    else:
        df.write.format(file_format).option("header", True).save(output_path)

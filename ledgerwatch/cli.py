"""Run a job or report from the command line.

Each keyword-only parameter with a supported type annotation is exposed as a command-line option.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal, InvalidOperation

from ledgerwatch.commands import COMMANDS, Command
from ledgerwatch.functions.rules import Limits
from ledgerwatch.session import get_session

_SPAN_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def amount(text: str) -> Decimal:
    """Parse a decimal number, such as 100000 or 0.9."""
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ValueError(text) from None


def span(text: str) -> timedelta:
    """Parse a duration, such as 90s, 30m, 48h or 7d."""
    if text[-1:] not in _SPAN_UNITS:
        raise ValueError(text)
    return timedelta(**{_SPAN_UNITS[text[-1]]: float(text[:-1])})


def limits(text: str) -> Limits:
    """Parse overrides for the default limits, such as upi=50000,wallet=5000."""
    overrides = (pair.split("=") for pair in text.split(","))
    return dataclasses.replace(
        Limits(), **{name: amount(value) for name, value in overrides}
    )


_OPTION_KWARGS_BY_TYPE = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "str | None": {},
    "int": {"type": int},
    "float": {"type": float},
    "Amount": {"type": amount},
    "Decimal": {"type": amount},
    "datetime": {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    "timedelta": {"type": span, "metavar": "N{s,m,h,d}"},
    "Limits": {"type": limits, "metavar": "RULE=AMOUNT,..."},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each job and report."""
    parser = argparse.ArgumentParser("ledgerwatch", description=__doc__.splitlines()[0])
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        docstring = inspect.getdoc(command)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=docstring), command
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerwatch").setLevel(logging.INFO)

    spark = get_session()
    command = COMMANDS[options.pop("command")]
    input_dir = options.pop("input")
    num_rows = options.pop("show")
    save_to = options.pop("save_to", None)
    result_df = command(spark, input_dir, **options)
    if save_to:
        result_df.write.parquet(save_to)
        result_df = spark.read.parquet(save_to)
    result_df.show(num_rows, truncate=False)


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    parameters = inspect.signature(command).parameters
    parser.add_argument("input", help="folder of the tables to read")
    if "output_dir" in parameters:
        parser.add_argument("output_dir", metavar="output", help="folder to publish in")
    else:
        parser.add_argument(
            "--save-to", metavar="FOLDER", help="new folder for the whole result"
        )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="default: 20"
    )
    for name, parameter in parameters.items():
        if (
            parameter.kind is parameter.KEYWORD_ONLY
            and parameter.annotation in _OPTION_KWARGS_BY_TYPE
        ):
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_OPTION_KWARGS_BY_TYPE[parameter.annotation],
            )

"""Shared CLI building blocks: the command type, common arguments and output helpers."""

from argparse import Namespace
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake.cleaning.rules import RULE_PRESETS
from meterlake.landing.audits import MONTH_IN_NAME_PATTERN
from meterlake.schema import DEFAULT_YEAR

_MAX_ROWS_SHOWN = 400

LANDING_ARGS = {"--landing": {"required": True, "help": "folder of downloaded files"}}
RULES_ARGS = {
    "--rules": {
        "choices": RULE_PRESETS,
        "default": "documented",
        "help": "cleaning rules",
    }
}
CALENDAR_ARGS = {
    "--year": {
        "type": int,
        "default": DEFAULT_YEAR,
        "help": "year to check and report on",
    },
    "--month-in-name": {
        "default": MONTH_IN_NAME_PATTERN,
        "help": "pattern whose group is a file's YYYY-MM",
    },
}
INTERVAL_ARGS = {
    "--interval": {"help": "such as '5 minutes'; without it, stop when nothing is left"}
}
OUTPUT_ARGS = {
    "--output": {
        "help": f"new folder for the whole result as Parquet; else {_MAX_ROWS_SHOWN} rows are printed"
    }
}
LISTING_OUTPUT_ARGS = {
    "--output": {
        "help": "new folder for the listing as Parquet; else all of it is printed"
    }
}


class CheckFailedError(RuntimeError):
    """Raised when a command runs to completion but its findings require a non-zero exit status."""


class Command(NamedTuple):
    """A CLI command: a handler whose docstring is the help text, and the `add_argument` kwargs for each option."""

    action: Callable[[SparkSession, Namespace], None]
    options: Mapping[str, dict]


def show(df: DataFrame) -> None:
    df.show(_MAX_ROWS_SHOWN, truncate=False)


def output_result(df: DataFrame, args: Namespace) -> None:
    """Write `df` as Parquet to the `--output` path, or print it if no path is given."""
    if args.output:
        df.write.parquet(args.output)
    else:
        show(df)


def output_listing(df: DataFrame, args: Namespace) -> None:
    """Like `output_result`, but print every row as tab-separated values."""
    if args.output:
        df.write.parquet(args.output)
        return
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def fail_if_any(findings: DataFrame, description: str) -> None:
    if count := findings.count():
        raise CheckFailedError(f"{description}: {count}")

"""Command-line interface: `python -m meterlake COMMAND`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterlake.cleaning.accounting import ReconciliationError
from meterlake.cli import folders, lake
from meterlake.cli.shared import CheckFailedError
from meterlake.landing.ingest import IncompleteIngestError
from meterlake.plans.lake import StepFailedError
from meterlake.session import build_session

logger = logging.getLogger(__name__)

COMMANDS = lake.COMMANDS | folders.COMMANDS


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="meterlake", description="A data lake for taxi ride records."
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (action, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option, kwargs in options.items():
            subparser.add_argument(option, **kwargs)
    return parser.parse_args(argv)


def execute(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command and return its exit status."""
    try:
        COMMANDS[options.command].action(spark, options)
    except (
        StepFailedError,
        IncompleteIngestError,
        ReconciliationError,
        CheckFailedError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    with build_session(f"meterlake {options.command}", dict(options.conf)) as spark:
        return execute(spark, options)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value

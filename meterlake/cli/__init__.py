"""Command-line interface with one subcommand per job. Also runs under ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterlake.cli import analysis, increments, layers, streams
from meterlake.cli.options import OPTIONS
from meterlake.session import RECOMMENDED_SETTINGS, default_settings
from meterlake.sources.parquet import write_parquet

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterlake", description="Build, check and serve a lake of cab trips."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in (
        layers.COMMANDS | increments.COMMANDS | streams.COMMANDS | analysis.COMMANDS
    ).items():
        subparser = subparsers.add_parser(
            name,
            help=command.handler.__doc__,
            description=command.handler.__doc__,
            epilog=command.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=command.handler, output=None)
        for option in command.options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"meterlake {args.command}").getOrCreate()
    with default_settings(spark, RECOMMENDED_SETTINGS):
        result = args.run(spark, args)
    if result is None:
        return
    if args.output:
        log.info(
            "%d rows written to %s", write_parquet(result, args.output), args.output
        )
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)

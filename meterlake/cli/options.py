"""Shared CLI option definitions and the subcommand registry."""

from argparse import Namespace
from collections.abc import Callable, Mapping
from datetime import date, datetime
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.rules import Period, TripRules
from meterlake.plans.layers import Lake
from meterlake.plans.publishing import LAYERS
from meterlake.plans.serving import PANELS, MartSettings

Arguments = Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | None]
Choice = TypeVar("Choice")

_DATABASE = "a JDBC URL, or a folder for tables in Spark's catalog"
OPTIONS = {
    "raw": dict(required=True, help="Parquet file or folder of raw trips"),
    "bronze": dict(required=True, help="folder of the bronze layer"),
    "silver": dict(required=True, help="folder of the silver layer"),
    "gold": dict(required=True, help="folder of the gold tables"),
    "report": dict(required=True, help="folder of the quality report"),
    "lake": dict(required=True, type=Lake, help="folder that holds all layers"),
    "folder": dict(required=True, help="folder for the job's own tables"),
    "input": dict(required=True, help="Parquet file or folder to take in"),
    "data": dict(required=True, help="folder of the source tables"),
    "storage": dict(
        required=True, help="address of the copy, such as an object store URI"
    ),
    "warehouse": dict(required=True, help=_DATABASE),
    "replica": dict(required=True, help=_DATABASE),
    "batch-label": dict(required=True, help="stored with every row as source_file"),
    "layout": dict(
        required=True,
        action="append",
        nargs=2,
        metavar=("LABEL", "PATH"),
        help="files of one layout",
    ),
    "year": dict(required=True, type=int),
    "month": dict(required=True, type=int, choices=range(1, 13)),
    "version": dict(required=True, type=int),
    "keep-versions": dict(
        required=True,
        type=int,
        help="how many of the latest versions must stay readable",
    ),
    "measure": dict(
        action="store_true", help="read every version to find its trips and revenue"
    ),
    "job": dict(required=True, help="one of the jobs below"),
    "panel": dict(required=True, choices=PANELS),
    "predict": dict(required=True, choices=("fare", "duration", "tip")),
    "cutoff": dict(
        required=True,
        type=datetime.fromisoformat,
        help="trips from this time on are held out",
    ),
    "name": dict(required=True, help="one of the queries below"),
    "period": dict(
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="reject pickups on other dates",
    ),
    "versioned": dict(
        action="store_true",
        help="keep versions, as update, append, compact and rollback need",
    ),
    "through": dict(
        type=date.fromisoformat, help="leave later deliveries for another run"
    ),
    "keep-tables": dict(
        action="store_true",
        help="only replace the rows of tables that were deployed before",
    ),
    "sample-size": dict(type=int, help="check about this many trips instead of all"),
    "strict": dict(action="store_true", help="stop if a quality check fails"),
    "mode": dict(
        default="overwrite", choices=("overwrite", "append", "ignore", "error")
    ),
    "conform": dict(
        action="store_true", help="load decimals, an id and a creation time"
    ),
    "truncate": dict(
        action="store_true",
        help="keep the definitions and indexes of overwritten tables",
    ),
    "peak-above": dict(
        type=int, default=MartSettings.peak_above, help="trips of a Peak hour"
    ),
    "moderate-above": dict(
        type=int, default=MartSettings.moderate_above, help="trips of a Moderate hour"
    ),
    "trend-start": dict(type=date.fromisoformat, default=MartSettings.trend_start),
    "layers": dict(nargs="+", choices=LAYERS, default=LAYERS),
    "publish-to": dict(help="also publish the lake to this address"),
    "run-id": dict(help="give an earlier run's id to resume it"),
    "retries": dict(
        type=int, default=1, help="further attempts at a stage that breaks"
    ),
    "every": dict(help="keep running, with a batch this often, such as '1 minute'"),
    "zones": dict(help="Parquet zone lookup, for borough-demand"),
    "model": dict(help="folder written by fit-tariff, for fare-scoring"),
    "output": dict(
        help="store the whole result in this Parquet folder instead of showing its first rows"
    ),
}

MART_OPTIONS = ("peak-above", "moderate-above", "trend-start")


class Command(NamedTuple):
    """A subcommand. The handler's docstring is used as help text, and any DataFrame it returns is displayed."""

    handler: Handler
    options: tuple[str, ...]
    epilog: str


class Commands(dict[str, Command]):
    """Registry of subcommands, keyed by name."""

    def add(
        self, name: str, *options: str, epilog: str = ""
    ) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self[name] = Command(handler, options, epilog)
            return handler

        return register


def format_choices(choices: Mapping[str, object]) -> str:
    """Format each choice as its name followed by the first line of its docstring."""
    return "\n".join(
        f"  {name:28}{choice.__doc__.splitlines()[0]}"
        for name, choice in sorted(choices.items())
    )


def get_choice(choices: Mapping[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise SystemExit(f"there is no {name}; choose from:\n{format_choices(choices)}")
    return choices[name]


def build_trip_rules(args: Arguments) -> TripRules:
    return TripRules(period=Period(*args.period) if args.period else None)


def mart_settings(args: Arguments) -> MartSettings:
    return MartSettings(args.peak_above, args.moderate_above, args.trend_start)

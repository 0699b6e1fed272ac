"""Commands for the streaming jobs."""

from pyspark.sql import SparkSession

from meterlake.cli.options import Arguments, Commands, get_choice, format_choices
from meterlake.models.tariff import MeterTariff
from meterlake.plans import layers
from meterlake.schemas import ZONE_SCHEMA
from meterlake.sources.parquet import read_parquet
from meterlake.sources.replay import watch_folder
from meterlake.streaming import enrichment, feed, summaries
from meterlake.streaming.revisions import RevisedZoneTotals
from meterlake.streaming.spells import PickupSessions

COMMANDS = Commands()

_JOBS = {
    "bronze": feed.BronzeIngest,
    "late-arrivals": feed.LateArrivals,
    "closed-hours": feed.FinalizedHourlyPickups,
    "silver": enrichment.SilverBuild,
    "fare-scoring": enrichment.FareScoring,
    "daily-summary": summaries.DailySummary,
    "borough-demand": summaries.BoroughDemand,
    "quality-alerts": summaries.QualityAlerts,
    "reversals": summaries.ReversalMatching,
    "busy-spells": PickupSessions,
    "zone-totals": RevisedZoneTotals,
}


@COMMANDS.add(
    "stream",
    "job",
    "input",
    "folder",
    "every",
    "zones",
    "model",
    epilog=format_choices(_JOBS),
)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job_class = get_choice(_JOBS, args.job)
    if job_class is summaries.BoroughDemand:
        job = job_class(
            spark,
            args.folder,
            read_parquet(spark, _get_required_option(args, "zones"), ZONE_SCHEMA),
        )
    elif job_class is enrichment.FareScoring:
        job = job_class(spark, args.folder, _get_required_option(args, "model"))
    else:
        job = job_class(spark, args.folder)
    job.run(watch_folder(spark, args.input, job.input_schema), args.every)


@COMMANDS.add("fit-tariff", "silver", "folder")
def _fit_tariff(spark: SparkSession, args: Arguments) -> None:
    """Fit and save the tariff model used by the fare-scoring stream."""
    MeterTariff.train(layers.open_silver_layer(spark, args.silver).read(), args.folder)


def _get_required_option(args: Arguments, option: str) -> str:
    if getattr(args, option) is None:
        raise SystemExit(f"{args.job} needs --{option}")
    return getattr(args, option)

"""Stateless streaming jobs that enrich each trip independently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, StructType

from meterlake.models.tariff import MeterTariff
from meterlake.operators.deliveries import as_bronze
from meterlake.operators.silver import transform_to_silver
from meterlake.schemas import (
    DELIVERY_SCHEMA,
    DROPOFF,
    PICKUP,
    ROUTE_KEYS,
    SILVER_SCHEMA,
)
from meterlake.streaming.job import AppendingJob

_SCORED_COLUMNS = (
    "delivery_date",
    PICKUP,
    DROPOFF,
    *ROUTE_KEYS,
    "trip_distance",
    "fare_amount",
)


class SilverBuild(AppendingJob):
    """Cleans and enriches deliveries as they arrive, and appends them to ``silver``."""

    input_schema = DELIVERY_SCHEMA
    table_name = "silver"
    schema = StructType([DELIVERY_SCHEMA["delivery_date"], *SILVER_SCHEMA])
    partition_by = ("pickup_month",)

    def transform(self, stream: DataFrame) -> DataFrame:
        return transform_to_silver(
            as_bronze(stream, keep=["delivery_date"]), self.rules
        )


@dataclass
class FareScoring(AppendingJob):
    """Scores incoming metered trips with a saved tariff model. The stream never updates the model."""

    model_path: str

    input_schema = DELIVERY_SCHEMA
    table_name = "scored_trips"
    schema = (
        StructType([DELIVERY_SCHEMA[name] for name in _SCORED_COLUMNS])
        .add("expected_fare", DoubleType())
        .add("suspicious", BooleanType())
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return MeterTariff.load(self.spark, self.model_path).score(
            transform_to_silver(stream, self.rules)
        )

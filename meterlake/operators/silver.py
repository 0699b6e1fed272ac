"""Row-level cleaning and enrichment for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from meterlake.functions import features
from meterlake.functions.expressions import fails, literal
from meterlake.functions.numeric import round_ratio
from meterlake.functions.rules import STANDARD_RULES, TripRules
from meterlake.schemas import PICKUP


def clean_trips(trips: DataFrame, rules: TripRules = STANDARD_RULES) -> DataFrame:
    """Keep trips that pass the cleaning rules. Does not deduplicate."""
    return trips.filter(rules.is_clean)


def filter_plausible_trips(
    trips: DataFrame, rules: TripRules = STANDARD_RULES
) -> DataFrame:
    """Keep trips with a plausible duration and speed."""
    return trips.filter(rules.is_plausible)


def with_features(trips: DataFrame) -> DataFrame:
    """Add the ten time, speed and fare features to every row, valid or not."""
    enriched_trips = trips.selectExpr(
        "*",
        f"{features.duration_minutes()} AS trip_duration_minutes",
        f"{features.speed_mph('trip_distance', features.duration_minutes())} AS speed_mph",
        f"hour({PICKUP}) AS pickup_hour",
        f"dayofweek({PICKUP}) AS pickup_day_of_week",
        f"month({PICKUP}) AS pickup_month",
        f"{features.fare_per_mile('fare_amount', 'trip_distance')} AS _fare_per_mile",
        f"{features.tip_percentage('tip_amount', 'fare_amount')} AS _tip_percentage",
    )
    return enriched_trips.selectExpr(
        "* EXCEPT (_fare_per_mile, _tip_percentage)",
        f"{features.time_of_day('pickup_hour')} AS time_of_day",
        f"{features.is_weekend('pickup_day_of_week')} AS is_weekend",
        f"{round_ratio('_fare_per_mile')} AS fare_per_mile",
        f"{round_ratio('_tip_percentage')} AS tip_percentage",
        f"{features.payment_label('payment_type')} AS payment_type_desc",
    )


def transform_to_silver(
    trips: DataFrame, rules: TripRules = STANDARD_RULES
) -> DataFrame:
    """Build silver rows by filtering out invalid trips and adding feature columns."""
    return with_features(filter_plausible_trips(clean_trips(trips, rules), rules))


def transform_archive_to_silver(
    archive: DataFrame, rules: TripRules = STANDARD_RULES
) -> DataFrame:
    """Drop rows with a fractional passenger count, which the archive schema allows, and transform to silver."""
    return transform_to_silver(
        archive.filter("passenger_count = rint(passenger_count)"), rules
    )


def get_rejected_trips(
    trips: DataFrame, rules: TripRules = STANDARD_RULES
) -> DataFrame:
    """Return the rows excluded from silver, with the names of the failed rules in ``reasons``.

    All failed cleaning rules are listed. Duration and speed are meaningless for a row that fails cleaning, so
    plausibility rules are checked only for clean rows, and only the first failure is reported.
    """
    cleaning_failures = ", ".join(
        f"if({fails(rule)}, {literal(name)}, NULL)"
        for name, rule in rules.cleaning.items()
    )
    plausibility_cases = " ".join(
        f"WHEN {fails(rule)} THEN {literal(name)}"
        for name, rule in rules.plausibility.items()
    )
    reasons_expr = f"CASE WHEN {fails(rules.is_clean)} THEN concat_ws(',', {cleaning_failures}) {plausibility_cases} END"
    return trips.filter(fails(rules.is_valid)).selectExpr(
        "*", f"{reasons_expr} AS reasons"
    )

"""Building blocks of the DuckDB statements that the tests compare the queries with."""

from meterlake.schemas import TRIP_COLUMNS

TRIP_COLUMN_LIST = ", ".join(TRIP_COLUMNS)


def round2_sql(value: str) -> str:
    """Round half away from zero to eight decimals and then to two."""
    return f"round(({value})::DECIMAL(38, 8), 2)::DOUBLE"


def _round2_via_string_sql(value: str) -> str:
    return f"round(({value})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


def enriched_trips_sql(table: str) -> str:
    """Every row of a table with its features, its rules as ``ok_`` flags and ``is_valid``."""
    return f"""(
    SELECT *,
        CASE WHEN isfinite(fare_amount) THEN fare_amount END AS fare,
        CASE WHEN isfinite(trip_distance) THEN trip_distance END AS miles,
        CASE WHEN isfinite(total_amount) THEN total_amount END AS total,
        CASE WHEN isfinite(tip_amount) THEN tip_amount END AS tip,
        date_trunc('second', tpep_pickup_datetime) AS pickup,
        date_trunc('second', tpep_dropoff_datetime) AS dropoff,
        pickup::DATE AS trip_date,
        date_diff('second', pickup, dropoff) AS trip_seconds,
        trip_seconds / 60 AS trip_duration_minutes,
        CASE WHEN trip_seconds > 0 THEN miles / (trip_duration_minutes / 60) END AS speed_mph,
        hour(pickup)::INT AS pickup_hour,
        (dayofweek(pickup) + 1)::INT AS pickup_day_of_week,
        month(pickup)::INT AS pickup_month,
        CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'morning'
             WHEN pickup_hour BETWEEN 12 AND 16 THEN 'afternoon'
             WHEN pickup_hour BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS time_of_day,
        coalesce(pickup_day_of_week IN (1, 7), false) AS is_weekend,
        CASE WHEN miles > 0 THEN {_round2_via_string_sql("fare / miles")} END AS fare_per_mile,
        CASE WHEN fare > 0 THEN {_round2_via_string_sql("tip / fare * 100")} ELSE 0 END AS tip_percentage,
        CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
             WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_type_desc,
        (fare > 0) IS TRUE AS ok_fare,
        (miles > 0 AND miles < 500) IS TRUE AS ok_distance,
        (total > 0 AND total < 2000) IS TRUE AS ok_total,
        (passenger_count IN (1, 2, 3, 4, 5, 6, 7, 8)) IS TRUE AS ok_passengers,
        (tpep_dropoff_datetime > tpep_pickup_datetime) IS TRUE AS ok_times,
        pulocationid IS NOT NULL AND dolocationid IS NOT NULL AS ok_zones,
        (trip_seconds > 0 AND trip_seconds < 10800) IS TRUE AS ok_duration,
        (speed_mph < 150) IS TRUE AS ok_speed,
        ok_fare AND ok_distance AND ok_total AND ok_passengers AND ok_times AND ok_zones AS is_clean,
        is_clean AND ok_duration AND ok_speed AS is_valid
    FROM {table})"""


def valid(table: str) -> str:
    """The valid rows of :func:`featured`."""
    return f"(SELECT * FROM {enriched_trips_sql(table)} WHERE is_valid)"


ALL_TRIPS = enriched_trips_sql("raw_trips")
VALID_TRIPS = valid("raw_trips")

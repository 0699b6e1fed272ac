"""Declared schemas of the source tables and of the bronze, silver and gold layers.

Trip timestamps are in the city's local time, so they use ``timestamp_ntz`` and are independent of the session
time zone. Every column is nullable.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_KEYS = ("pulocationid", "dolocationid")


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The 19 columns of a meter record, in file order.
TRIP_SCHEMA = StructType(
    _fields(
        vendorid=IntegerType(),
        tpep_pickup_datetime=TimestampNTZType(),
        tpep_dropoff_datetime=TimestampNTZType(),
        passenger_count=LongType(),
        trip_distance=DoubleType(),
        ratecodeid=LongType(),
        store_and_fwd_flag=StringType(),
        pulocationid=IntegerType(),
        dolocationid=IntegerType(),
        payment_type=LongType(),
        fare_amount=DoubleType(),
        extra=DoubleType(),
        mta_tax=DoubleType(),
        tip_amount=DoubleType(),
        tolls_amount=DoubleType(),
        improvement_surcharge=DoubleType(),
        total_amount=DoubleType(),
        congestion_surcharge=DoubleType(),
        airport_fee=DoubleType(),
    )
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

BRONZE_SCHEMA = StructType(
    TRIP_SCHEMA.fields
    + _fields(ingestion_timestamp=TimestampType(), source_file=StringType())
)

SILVER_SCHEMA = StructType(
    BRONZE_SCHEMA.fields
    + _fields(
        trip_duration_minutes=DoubleType(),
        speed_mph=DoubleType(),
        pickup_hour=IntegerType(),
        pickup_day_of_week=IntegerType(),
        pickup_month=IntegerType(),
        time_of_day=StringType(),
        is_weekend=BooleanType(),
        fare_per_mile=DoubleType(),
        tip_percentage=DoubleType(),
        payment_type_desc=StringType(),
    )
)

GOLD_SCHEMAS = {
    "hourly_stats": StructType(
        _fields(
            pickup_month=IntegerType(),
            pickup_day_of_week=IntegerType(),
            pickup_hour=IntegerType(),
            time_of_day=StringType(),
            is_weekend=BooleanType(),
            total_trips=LongType(),
            avg_distance_miles=DoubleType(),
            avg_duration_minutes=DoubleType(),
            avg_fare=DoubleType(),
            total_revenue=DoubleType(),
            avg_tip_pct=DoubleType(),
            avg_speed_mph=DoubleType(),
        )
    ),
    "location_stats": StructType(
        _fields(
            pulocationid=IntegerType(),
            total_pickups=LongType(),
            avg_fare=DoubleType(),
            avg_distance=DoubleType(),
            avg_tip_pct=DoubleType(),
            total_revenue=DoubleType(),
        )
    ),
    "payment_stats": StructType(
        _fields(
            payment_type_desc=StringType(),
            pickup_month=IntegerType(),
            total_trips=LongType(),
            avg_fare=DoubleType(),
            avg_tip=DoubleType(),
            total_revenue=DoubleType(),
        )
    ),
    "daily_summary": StructType(
        _fields(
            trip_date=DateType(),
            pickup_month=IntegerType(),
            total_trips=LongType(),
            daily_revenue=DoubleType(),
            avg_distance=DoubleType(),
            avg_fare=DoubleType(),
            active_pickup_zones=LongType(),
        )
    ),
}

DELIVERY_SCHEMA = StructType(_fields(delivery_date=DateType()) + TRIP_SCHEMA.fields)

REVISION_SCHEMA = StructType(
    _fields(
        revision_id=LongType(),
        trip_id=LongType(),
        revised_at=TimestampNTZType(),
        change_type=StringType(),
        change_note=StringType(),
    )
    + TRIP_SCHEMA.fields
)

MESSAGE_SCHEMA = StructType(
    _fields(
        message_id=LongType(), published_at=TimestampNTZType(), payload=StringType()
    )
)

ZONE_SCHEMA = StructType(
    _fields(
        locationid=LongType(),
        borough=StringType(),
        zone_name=StringType(),
        service_zone=StringType(),
    )
)

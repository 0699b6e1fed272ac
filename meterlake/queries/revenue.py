"""Revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import revenue
from meterlake.operators.silver import transform_archive_to_silver
from meterlake.queries.inputs import REPORTING_PERIOD, valid_trips
from meterlake.queries.shared_sql import ALL_TRIPS, VALID_TRIPS, round2_sql, valid
from meterlake.sources.tables import read_table


def zone_revenue_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily revenue trends per pickup zone, including dates with no trips."""
    return revenue.compute_zone_revenue_trends(
        valid_trips(spark, sf_dir), REPORTING_PERIOD
    )


ZONE_REVENUE_TRENDS_SQL = f"""
WITH in_period AS (
    FROM {VALID_TRIPS} WHERE trip_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
), calendar AS (
    SELECT pulocationid, DATE '2024-01-01' + unnest(range(91))::INT AS trip_date
    FROM (SELECT DISTINCT pulocationid FROM in_period)
), days AS (
    SELECT pulocationid, trip_date, count(total) AS trips, {round2_sql("coalesce(sum(total), 0)")} AS revenue
    FROM calendar LEFT JOIN in_period USING (pulocationid, trip_date) GROUP BY ALL
)
SELECT *, {round2_sql("avg(revenue) OVER (by_date ROWS 6 PRECEDING)")} AS revenue_7day_avg,
    {round2_sql("sum(revenue) OVER by_date")} AS revenue_to_date,
    {round2_sql("100 * (revenue - lag(revenue, 7) OVER by_date) / nullif(lag(revenue, 7) OVER by_date, 0)")}
        AS week_over_week_pct
FROM days WINDOW by_date AS (PARTITION BY pulocationid ORDER BY trip_date)"""


def revenue_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trips and revenue by month, vendor, payment method and time of day, with all subtotals."""
    return revenue.build_revenue_cube(valid_trips(spark, sf_dir))


REVENUE_CUBE_SQL = f"""
SELECT grouping(month_start, vendorid, payment_type_desc, time_of_day)::INT AS rolled_up,
    month_start, vendorid, payment_type_desc, time_of_day, count(*) AS trips, {round2_sql("sum(total)")} AS revenue,
    avg(fare) AS avg_fare, count(DISTINCT pulocationid) AS pickup_zones
FROM (SELECT *, date_trunc('month', pickup)::DATE AS month_start FROM {VALID_TRIPS})
GROUP BY CUBE (month_start, vendorid, payment_type_desc, time_of_day) HAVING trips > 0"""


def net_revenue_after_reversals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily revenue net of refunded trips."""
    return revenue.net_revenue(read_table(spark, sf_dir, "raw_trips"))


NET_REVENUE_SQL = f"""
SELECT trip_date, count(*) FILTER (is_valid) AS trips, count(*) FILTER (total < 0) AS reversals,
    count(*) FILTER (is_cancelled) AS cancelled_trips, {round2_sql("sum(if(is_valid, total, 0))")} AS gross_revenue,
    {round2_sql("sum(if(is_cancelled, total, 0))")} AS cancelled_revenue,
    {round2_sql("gross_revenue - cancelled_revenue")} AS net_revenue
FROM (
    SELECT *, is_valid AND row_number() OVER (bill ORDER BY total DESC) <= count_if(total < 0) OVER bill
        AS is_cancelled
    FROM {ALL_TRIPS} WHERE trip_date IS NOT NULL AND (is_valid OR total < 0)
    WINDOW bill AS (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
            abs(total)))
GROUP BY trip_date"""


def trip_value_deciles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group trips into deciles by total amount and compute each decile's revenue share."""
    return revenue.compute_value_deciles(valid_trips(spark, sf_dir))


TRIP_VALUE_DECILES_SQL = f"""
SELECT *, 100 * revenue / sum(revenue) OVER () AS revenue_share_pct FROM (
    SELECT decile, count(*) AS trips, min(total) AS min_total, max(total) AS max_total,
        {round2_sql("sum(total)")} AS revenue
    FROM (SELECT total, (ntile(10) OVER (ORDER BY total))::INT AS decile FROM {VALID_TRIPS}) GROUP BY ALL)"""


def zone_year_over_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each zone's monthly trips, revenue and market share with the same month of the archived year."""
    archive_df = transform_archive_to_silver(read_table(spark, sf_dir, "archive_trips"))
    return revenue.compute_zone_year_over_year(
        archive_df, valid_trips(spark, sf_dir), REPORTING_PERIOD.first.year
    )


ZONE_YEAR_OVER_YEAR_SQL = f"""
SELECT *, {round2_sql("100 * (revenue_now - revenue_before) / nullif(revenue_before, 0)")} AS revenue_change_pct,
    100 * trips_before / nullif(sum(trips_before) OVER (PARTITION BY pickup_month), 0) AS share_before_pct,
    100 * trips_now / nullif(sum(trips_now) OVER (PARTITION BY pickup_month), 0) AS share_now_pct
FROM (
    SELECT pulocationid, pickup_month, count(*) FILTER (archived) AS trips_before,
        count(*) FILTER (NOT archived) AS trips_now, {round2_sql("sum(if(archived, total, 0))")} AS revenue_before,
        {round2_sql("sum(if(archived, 0, total))")} AS revenue_now
    FROM (
        SELECT pulocationid, pickup_month, total, true AS archived
        FROM {valid("archive_trips")} WHERE year(pickup) = 2023
        UNION ALL SELECT pulocationid, pickup_month, total, false FROM {VALID_TRIPS} WHERE year(pickup) = 2024)
    GROUP BY ALL)"""


def revenue_change_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each month's year-over-year revenue change into volume, zone mix and price effects."""
    return revenue.decompose_revenue_change(zone_year_over_year(spark, sf_dir))


REVENUE_CHANGE_CAUSES_SQL = f"""
SELECT pickup_month, n0 AS trips_before, n1 AS trips_now, r0 AS revenue_before, r1 AS revenue_now,
    (n1 - n0) * r0 / n0 AS volume_effect, r1 - r0 - volume_effect - repriced AS zone_mix_effect,
    repriced AS price_effect
FROM (
    SELECT pickup_month, sum(trips_before)::BIGINT AS n0, sum(trips_now)::BIGINT AS n1,
        {round2_sql("sum(revenue_before)")} AS r0, {round2_sql("sum(revenue_now)")} AS r1,
        sum(if(trips_before > 0, revenue_now - trips_now * revenue_before / trips_before, 0)) AS repriced
    FROM ({ZONE_YEAR_OVER_YEAR_SQL}) GROUP BY ALL)
WHERE n0 > 0 AND n1 > 0"""

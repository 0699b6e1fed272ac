"""Data profiling, quality checks and audits for raw trips and downstream layers."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import audits, drift, outages, quality
from meterlake.operators.constraints import run_column_tests
from meterlake.operators.gold import daily_summary
from meterlake.operators.marts import build_revenue_trends
from meterlake.operators.repair import IMPUTATION_FLAGS
from meterlake.operators.sampling import estimate_pass_rates
from meterlake.operators.silver import transform_archive_to_silver, transform_to_silver
from meterlake.plans import validation
from meterlake.plans.layers import read_gold
from meterlake.queries.gold import DAILY_SUMMARY_SQL
from meterlake.queries.inputs import (
    REPORTING_PERIOD,
    create_lake_with_all_layers,
    create_lake_with_silver_and_gold,
    valid_trips,
)
from meterlake.queries.shared_sql import (
    ALL_TRIPS,
    TRIP_COLUMN_LIST,
    VALID_TRIPS,
    enriched_trips_sql,
    round2_sql,
    valid,
)
from meterlake.schemas import DROPOFF, PICKUP, ROUTE_KEYS, TRIP_COLUMNS
from meterlake.sources.parquet import read_parquet, write_and_reload
from meterlake.sources.storage import child
from meterlake.sources.tables import read_table, table_path
from meterlake.sources.workspace import create_workspace


def raw_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw column's data type and null count, with summary statistics for the five main measures."""
    return validation.profile_files(spark, table_path(sf_dir, "raw_trips")).columns


RAW_PROFILE_SQL = """
WITH layout AS (
    SELECT column_name, (row_number() OVER ())::INT AS column_no,
        CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
        (SELECT count(*) FROM raw_trips) AS row_count
    FROM (DESCRIBE raw_trips)
), gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM raw_trips)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
), measures AS (
    SELECT column_name, count(*) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
        min(x) AS min_value, max(x) AS max_value
    FROM (UNPIVOT (SELECT fare_amount, trip_distance, passenger_count::DOUBLE AS passenger_count, tip_amount,
                total_amount FROM raw_trips) ON COLUMNS(*) INTO NAME column_name VALUE x)
    WHERE isfinite(x) GROUP BY ALL
)
SELECT * REPLACE (
    CASE WHEN column_name IN ('fare_amount', 'trip_distance', 'passenger_count', 'tip_amount', 'total_amount')
        THEN coalesce(value_count, 0) END AS value_count)
FROM layout JOIN gaps USING (column_name) LEFT JOIN measures USING (column_name)"""


def quality_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the silver row-level quality checks on all valid trips."""
    return quality.check_rows(valid_trips(spark, sf_dir))


_CHECK_COUNTS = """count(*) AS total_rows,
    count(*) FILTER (fare > 0) AS "fare_amount is positive",
    count(*) FILTER (miles > 0) AS "trip_distance is positive",
    count(*) FILTER (miles < 500) AS "trip_distance under 500 miles",
    count(*) FILTER (passenger_count BETWEEN 1 AND 8) AS "passenger_count between 1 and 8",
    count(*) FILTER (total > 0) AS "total_amount is positive",
    count(pickup) AS "tpep_pickup_datetime not null",
    count(dropoff) AS "tpep_dropoff_datetime not null",
    count(*) FILTER (trip_seconds > 0) AS "trip_duration_minutes is positive",
    count(*) FILTER (trip_seconds < 10800) AS "trip_duration under 180 minutes",
    count(*) FILTER (speed_mph < 150) AS "speed_mph under 150",
    count(pulocationid) AS "PULocationID not null",
    count(*) FILTER (payment_type BETWEEN 1 AND 6) AS "payment_type is valid code",
    count(*) FILTER (tip_percentage BETWEEN 0 AND 200) AS "tip_percentage between 0 and 200"
"""
_CHECK_RESULTS = f"""check_name,
    if(100 * passing_rows >= if(check_name LIKE 'payment%', 99, 100) * total_rows, 'PASS', 'FAIL') AS status,
    passing_rows, total_rows, {round2_sql("100 * passing_rows / nullif(total_rows, 0)")} AS pass_rate_pct"""
QUALITY_SILVER_SQL = f"""
SELECT {_CHECK_RESULTS} FROM (
    UNPIVOT (SELECT {_CHECK_COUNTS} FROM {VALID_TRIPS})
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE passing_rows)"""


def delivery_check_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run row-level checks on each delivery's valid trips and flag pass/fail transitions."""
    return quality.check_history(
        transform_to_silver(read_table(spark, sf_dir, "trip_deliveries")),
        "delivery_date",
    )


DELIVERY_CHECK_HISTORY_SQL = f"""
SELECT *, CASE lag(status) OVER (PARTITION BY check_name ORDER BY delivery_date) || ' to ' || status
    WHEN 'PASS to FAIL' THEN 'broke' WHEN 'FAIL to PASS' THEN 'recovered' END AS change
FROM (
    SELECT delivery_date, {_CHECK_RESULTS} FROM (
        UNPIVOT (SELECT delivery_date, {_CHECK_COUNTS} FROM {valid("trip_deliveries")} GROUP BY ALL)
        ON COLUMNS(* EXCLUDE (delivery_date, total_rows)) INTO NAME check_name VALUE passing_rows))"""


def quality_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run table-level quality checks on the daily summary."""
    return quality.check_table(daily_summary(valid_trips(spark, sf_dir)))


QUALITY_DAILY_SQL = f"""
WITH days AS ({DAILY_SUMMARY_SQL})
SELECT check_name, if(holds IS NOT FALSE, 'PASS', 'FAIL') AS status, detail FROM (
    SELECT 'No null trip_date', bool_and(trip_date IS NOT NULL), '' FROM days
    UNION ALL SELECT 'total_trips always positive', min(total_trips) > 0, '' FROM days
    UNION ALL SELECT 'daily_revenue always positive', min(daily_revenue) > 0, '' FROM days
    UNION ALL SELECT 'avg_fare is reasonable', min(avg_fare) > 0 AND max(avg_fare) < 500, '' FROM days
    UNION ALL SELECT 'No duplicate dates', count(DISTINCT trip_date) = count(*),
        '(' || count(DISTINCT trip_date) || ' unique dates)' FROM days
) AS checks (check_name, holds, detail)"""


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the stored silver and gold layers, write the quality report and return its scorecard."""
    lake = create_lake_with_silver_and_gold(spark, sf_dir)
    return quality.scorecard(
        validation.report_quality(spark, lake.silver, lake.gold, lake.quality)
    )


QUALITY_SCORECARD_SQL = f"""
SELECT coalesce(checked, 'overall') AS layer, count(*) FILTER (status = 'PASS') AS checks_passed,
    count(*) AS checks_run
FROM (
    SELECT 'silver' AS checked, status FROM ({QUALITY_SILVER_SQL})
    UNION ALL SELECT 'gold', status FROM ({QUALITY_DAILY_SQL}))
GROUP BY ROLLUP (checked)"""


def cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows removed by each of the two cleaning stages."""
    return audits.audit_cleaning_stages(read_table(spark, sf_dir, "raw_trips"))


CLEANING_AUDIT_SQL = f"""
SELECT count(*) AS rows_before, count(*) FILTER (is_clean) AS rows_after_cleaning,
    count(*) FILTER (NOT is_clean) AS rows_removed,
    {round2_sql("100 * rows_removed / nullif(rows_before, 0)")} AS removed_pct,
    count(*) FILTER (is_clean AND NOT is_valid) AS rows_implausible, count(*) FILTER (is_valid) AS silver_rows
FROM {ALL_TRIPS}"""


def rejected_trips_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split raw trips into valid and quarantined rows, and return the latter with their rejection reasons."""
    workspace_dir = create_workspace(spark, "quarantine")
    validation.quarantine(read_table(spark, sf_dir, "raw_trips"), workspace_dir)
    return read_parquet(spark, child(workspace_dir, "quarantine"))


REJECTED_TRIPS_SQL = f"""
SELECT {TRIP_COLUMN_LIST}, concat_ws(',',
    if(ok_fare, NULL, 'fare'), if(ok_distance, NULL, 'distance'), if(ok_total, NULL, 'total'),
    if(ok_passengers, NULL, 'passengers'), if(ok_times, NULL, 'times'), if(ok_zones, NULL, 'zones'),
    if(is_clean, if(ok_duration, 'speed', 'duration'), NULL)) AS reasons
FROM {ALL_TRIPS} WHERE NOT is_valid"""


def rejected_trips_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing passenger counts and invalid distances with route medians, and flag trips that become valid."""
    path = child(create_workspace(spark, "repair"), "recovered_trips")
    source_columns = (
        "vendorid",
        PICKUP,
        DROPOFF,
        *ROUTE_KEYS,
        "fare_amount",
        "total_amount",
    )
    imputed_df = validation.repair(read_table(spark, sf_dir, "raw_trips"), path)
    return imputed_df.select(
        *source_columns,
        "passenger_count",
        "trip_distance",
        *IMPUTATION_FLAGS,
        "recovered",
    )


FILLED_GAPS_SQL = f"""
WITH medians AS (
    SELECT pulocationid, dolocationid,
        list_sort(list(passenger_count))[(count(*) + 1) // 2] AS usual_passengers,
        list_sort(list(miles))[(count(*) + 1) // 2] AS usual_miles
    FROM {VALID_TRIPS} GROUP BY pulocationid, dolocationid
), gaps AS (
    SELECT {TRIP_COLUMN_LIST}, passenger_count IS NULL AS passenger_gap, NOT ok_distance AS distance_gap
    FROM {ALL_TRIPS} WHERE passenger_gap OR distance_gap
), filled AS (
    SELECT * REPLACE (
        coalesce(passenger_count, usual_passengers) AS passenger_count,
        if(distance_gap, usual_miles, trip_distance) AS trip_distance)
    FROM gaps LEFT JOIN medians USING (pulocationid, dolocationid)
)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount, total_amount,
    passenger_count, trip_distance, passenger_gap, distance_gap, is_valid AS recovered
FROM {enriched_trips_sql("filled")}"""


def vendor_quality_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count validation rule violations by vendor and pickup date."""
    return audits.count_vendor_violations(
        read_table(spark, sf_dir, "raw_trips"), REPORTING_PERIOD
    )


VENDOR_QUALITY_BY_DAY_SQL = f"""
SELECT vendorid, trip_date AS pickup_date,
    (trip_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31') IS NOT TRUE AS outside_period,
    count(*) AS total_rows, count(*) FILTER (is_valid) AS valid_trips,
    count(*) FILTER (NOT ok_fare) AS bad_fare, count(*) FILTER (NOT ok_distance) AS bad_distance,
    count(*) FILTER (NOT ok_total) AS bad_total, count(*) FILTER (NOT ok_passengers) AS bad_passengers,
    count(*) FILTER (NOT ok_zones) AS bad_zones, count(*) FILTER (NOT ok_duration) AS bad_duration,
    count(*) FILTER (speed_mph >= 150) AS too_fast
FROM {ALL_TRIPS} GROUP BY ALL"""


def vendor_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect date ranges in which most of a vendor's valid trips are missing, and estimate the missing revenue."""
    return outages.detect_vendor_outages(
        read_table(spark, sf_dir, "raw_trips"), REPORTING_PERIOD
    )


VENDOR_OUTAGES_SQL = f"""
WITH sent AS (
    FROM {ALL_TRIPS} WHERE vendorid IS NOT NULL AND trip_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
), calendar AS (
    SELECT vendorid AS vendor, count(*) AS own, (SELECT count(*) FROM sent) - count(*) AS others,
        count(*) FILTER (is_valid) / count(*) AS pass_rate, coalesce(avg(total) FILTER (is_valid), 0) AS mean_total,
        DATE '2024-01-01' + unnest(range(91))::INT AS trip_date
    FROM sent GROUP BY vendorid
), days AS (
    SELECT calendar.*, count(*) AS everyone, count(*) FILTER (vendorid = vendor) AS records,
        count(*) FILTER (vendorid = vendor AND is_valid) AS passed
    FROM calendar JOIN sent USING (trip_date) GROUP BY ALL
), short_days AS (
    SELECT *, 'silent' AS cause, records AS k, everyone AS n, own / (own + others) AS p,
        ((everyone - records) * own / others - records) * pass_rate AS lost
    FROM days WHERE 2 * records * others < (everyone - records) * own
    UNION ALL SELECT *, 'rejected', passed, records, pass_rate, records * pass_rate - passed
    FROM days WHERE 2 * passed < records * pass_rate
), run_starts AS (
    SELECT vendor, cause, trip_date AS first_date FROM short_days
    QUALIFY lag(trip_date) OVER (PARTITION BY vendor, cause ORDER BY trip_date) IS DISTINCT FROM trip_date - 1
), runs AS (
    SELECT day.vendor AS vendorid, day.cause, first_date, max(trip_date) AS last_date, sum(passed)::BIGINT AS trips,
        {round2_sql("sum(lost)")} AS missing_trips, {round2_sql("sum(lost * mean_total)")} AS missing_revenue,
        sum(k) / sum(n) AS q, sum(n) AS draws, p
    FROM short_days day ASOF JOIN run_starts
        ON day.vendor = run_starts.vendor AND day.cause = run_starts.cause AND trip_date >= first_date
    GROUP BY ALL
)
SELECT * EXCLUDE (q, draws, p),
    {round2_sql("sqrt(2 * draws * ln((q / p) ** q * ((1 - q) / (1 - p)) ** (1 - q)))")} AS sigmas,
    sigmas >= 4 AS beyond_chance
FROM runs"""


def duplicate_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the deduplicated raw trips and return the records that had duplicates."""
    path = child(create_workspace(spark, "duplicates"), "distinct_trips")
    return validation.deduplicate(read_table(spark, sf_dir, "raw_trips"), path)


DUPLICATE_TRIPS_SQL = (
    "SELECT *, count(*) AS copies FROM raw_trips GROUP BY ALL HAVING copies > 1"
)


def charge_total_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize discrepancies between billed totals and itemized charges by vendor and payment type."""
    return audits.summarize_billing_discrepancies(valid_trips(spark, sf_dir))


CHARGE_TOTAL_AUDIT_SQL = f"""
SELECT vendorid, payment_type, count(*) AS trips, count(*) FILTER (gap > 0) AS overbilled_trips,
    count(*) FILTER (gap < 0) AS underbilled_trips, sum(gap)::BIGINT AS net_gap_cents,
    max(abs(gap))::BIGINT AS max_abs_gap_cents
FROM (
    SELECT vendorid, payment_type, list_sum([
        round(amount::VARCHAR::DECIMAL(34, 18) * 100)
        FOR amount IN [total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount,
            -improvement_surcharge, -congestion_surcharge, -airport_fee]
        IF isfinite(amount)]) AS gap
    FROM {VALID_TRIPS})
GROUP BY ALL"""


def source_schema_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the declared not-null, unique, accepted-value and relationship tests on the source tables."""
    return run_column_tests(
        {
            table: read_table(spark, sf_dir, table)
            for table in ("raw_trips", "zone_lookup")
        }
    )


SOURCE_SCHEMA_TESTS_SQL = """
WITH trips AS (
    SELECT 'raw_trips' AS table_name, count(*) AS total_rows,
        count(*) - count(vendorid) AS "vendorid not_null",
        count(*) - count(tpep_pickup_datetime) AS "tpep_pickup_datetime not_null",
        count(*) - count(tpep_dropoff_datetime) AS "tpep_dropoff_datetime not_null",
        count(*) - count(passenger_count) AS "passenger_count not_null",
        count(*) FILTER (payment_type NOT BETWEEN 1 AND 6) AS "payment_type accepted_values",
        count(*) FILTER (ratecodeid NOT BETWEEN 1 AND 6) AS "ratecodeid accepted_values",
        count(*) FILTER (store_and_fwd_flag NOT IN ('Y', 'N')) AS "store_and_fwd_flag accepted_values",
        count(pulocationid) - count(origin.locationid) AS "pulocationid relationships",
        count(dolocationid) - count(destination.locationid) AS "dolocationid relationships"
    FROM raw_trips
    LEFT JOIN zone_lookup origin ON origin.locationid = pulocationid
    LEFT JOIN zone_lookup destination ON destination.locationid = dolocationid
), zones AS (
    SELECT 'zone_lookup' AS table_name, count(*) AS total_rows,
        count(*) - count(borough) AS "borough not_null",
        count(locationid) FILTER (same_id > 1) AS "locationid unique",
        count(zone_name) FILTER (same_name > 1) AS "zone_name unique"
    FROM (SELECT *, count(*) OVER (PARTITION BY locationid) AS same_id,
            count(*) OVER (PARTITION BY zone_name) AS same_name FROM zone_lookup)
)
SELECT table_name, split_part(test, ' ', 1) AS column_name, split_part(test, ' ', 2) AS test_name,
    failing_rows, total_rows, if(failing_rows = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT (FROM trips UNION ALL BY NAME FROM zones)
    ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME test VALUE failing_rows)"""


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all layers and the revenue trends mart, then reconcile monthly trip counts across them."""
    lake = create_lake_with_all_layers(spark, sf_dir)
    trends_df = build_revenue_trends(read_gold(spark, lake.gold)["daily_summary"])
    return validation.reconcile(
        spark,
        lake,
        write_and_reload(trends_df, child(lake.root, "mart_revenue_trends")),
    )


LAYER_RECONCILIATION_SQL = f"""
SELECT pickup_month, count(*) AS bronze_rows, count(*) FILTER (NOT is_valid) AS rejected_rows,
    count(*) FILTER (is_valid) AS silver_rows,
    silver_rows AS hourly_trips, silver_rows AS payment_trips, silver_rows AS daily_trips,
    count(*) FILTER (is_valid AND trip_date >= DATE '2024-01-01') AS trend_trips,
    {round2_sql("coalesce(sum(total) FILTER (is_valid), 0)")} AS silver_revenue,
    {round2_sql("coalesce(max(by_days), 0)")} AS gold_revenue
FROM {ALL_TRIPS}
LEFT JOIN (SELECT pickup_month, sum(daily_revenue) AS by_days FROM ({DAILY_SUMMARY_SQL}) GROUP BY ALL)
    USING (pickup_month)
GROUP BY pickup_month"""


def measure_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure distribution drift in fare, distance, total and duration relative to the archived year."""
    archive_df = transform_archive_to_silver(read_table(spark, sf_dir, "archive_trips"))
    return drift.measure_drift(archive_df, valid_trips(spark, sf_dir))


MEASURE_DRIFT_SQL = f"""
WITH readings AS (
    UNPIVOT (
        SELECT true AS archived, fare_amount, trip_distance, total_amount, trip_duration_minutes AS minutes
        FROM {valid("archive_trips")}
        UNION ALL SELECT false, fare_amount, trip_distance, total_amount, trip_duration_minutes
        FROM {VALID_TRIPS}
    ) ON COLUMNS(* EXCLUDE (archived)) INTO NAME measure VALUE x
), sides AS (
    SELECT measure, list(x ORDER BY x) FILTER (archived) AS sorted, count(*) FILTER (archived) AS n,
        count(*) FILTER (NOT archived) AS m
    FROM readings GROUP BY ALL HAVING n > 0 AND m > 0
), cuts AS (
    SELECT measure, n, m, [sorted[(k * n + 9) // 10] FOR k IN range(1, 10)] AS points FROM sides
), binned AS (
    SELECT measure, archived, 1 + len([point FOR point IN points IF point < x]) AS bin
    FROM readings JOIN cuts USING (measure)
), counts AS (
    SELECT measure, bin::INT AS bin, count(*) FILTER (archived) AS archive_count,
        count(*) FILTER (NOT archived) AS current_count,
        (archive_count + 0.5) / (max(n) + 5) AS a, (current_count + 0.5) / (max(m) + 5) AS c
    FROM (SELECT measure, n, m, unnest(range(1, 11)) AS bin FROM cuts) LEFT JOIN binned USING (measure, bin)
    GROUP BY measure, bin
)
SELECT measure, bin, archive_count, current_count, (c - a) * ln(c / a) AS drift_term,
    sum((c - a) * ln(c / a)) OVER (PARTITION BY measure) AS drift_index
FROM counts"""


def silver_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible random sample of about 50,000 valid trips."""
    return validation.draw_sample(valid_trips(spark, sf_dir).selectExpr(*TRIP_COLUMNS))


def sampled_quality_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the pass rate of each cleaning rule from a sample of about 50,000 raw rows."""
    return estimate_pass_rates(read_table(spark, sf_dir, "raw_trips"))

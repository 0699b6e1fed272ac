"""Queries that run the incremental jobs: delivery loads, backfills and revisions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.expressions import columns, literal
from meterlake.functions.numeric import rounded_sum, sum_money
from meterlake.operators import revisions
from meterlake.operators.combine import union_by_name
from meterlake.operators.gold import compute_table_totals
from meterlake.plans import backup, maintenance
from meterlake.plans.billing import CurrentTrips, store_trip_history
from meterlake.plans.daily import IncrementalRefresh
from meterlake.plans.deliveries import (
    DeliveryGate,
    Inbox,
    RunningDailySummary,
    append_report,
    append_to_silver,
    load_deliveries,
    update_gold,
)
from meterlake.plans.layers import (
    read_gold,
    open_silver_layer,
    store_silver,
    open_versioned_silver,
)
from meterlake.queries.gold import DAILY_SUMMARY_EXPRS
from meterlake.queries.inputs import BATCH_LABEL, bronze_rows, create_lake
from meterlake.queries.shared_sql import (
    TRIP_COLUMN_LIST,
    VALID_TRIPS,
    enriched_trips_sql,
    round2_sql,
    valid,
)
from meterlake.schemas import PICKUP, TRIP_COLUMNS
from meterlake.sources.storage import child
from meterlake.sources.tables import read_table, table_path
from meterlake.sources.workspace import materialize, create_workspace

BACKFILL_MONTH = (2024, 2)
BACKUP_DAY = date(2024, 4, 9)
RESTATEMENT_CUTOFF = datetime(2024, 3, 1)

_SAME_RECORD = " AND ".join(
    f"earlier.{name} IS NOT DISTINCT FROM delivered.{name}" for name in TRIP_COLUMNS
)
_FLAGGED_DELIVERIES = enriched_trips_sql(f"""(
    SELECT *, EXISTS (FROM raw_trips earlier WHERE {_SAME_RECORD}) OR EXISTS (
        FROM trip_deliveries earlier WHERE {_SAME_RECORD} AND earlier.delivery_date < delivered.delivery_date
    ) AS is_resent
    FROM trip_deliveries delivered)""")
_OLD_AND_NEW_TRIPS = f"""(
    FROM {VALID_TRIPS} UNION ALL BY NAME FROM {_FLAGGED_DELIVERIES} WHERE is_valid AND NOT is_resent)"""
_IS_LATEST = "row_number() OVER (PARTITION BY trip_id ORDER BY revised_at DESC, revision_id DESC) = 1"


def _get_midpoint_date(df: DataFrame, time_col: str) -> date | None:
    """Return the midpoint of a date or timestamp column's range, or None if it has no values."""
    min_time, max_time = df.selectExpr(f"min({time_col})", f"max({time_col})").first()
    return min_time + (max_time - min_time) / 2 if min_time else None


def _first_half_predicate(df: DataFrame, time_col: str) -> str:
    """Return a SQL predicate matching rows at or before :func:`_get_midpoint_date`."""
    midpoint = _get_midpoint_date(df, time_col)
    return f"{time_col} <= {literal(midpoint)}" if midpoint else "true"


def silver_incremental_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the earlier deliveries to silver, rerun with all deliveries, and return row counts per delivery."""
    lake = create_lake(spark)
    history_df = bronze_rows(spark, sf_dir)
    deliveries_df = read_table(spark, sf_dir, "trip_deliveries")
    store_silver(history_df, lake.silver, versioned=True)
    inbox = Inbox(spark, lake.inbox)
    silver = open_versioned_silver(spark, lake.silver)
    for batch_df in (
        deliveries_df.filter(_first_half_predicate(deliveries_df, "delivery_date")),
        deliveries_df,
    ):
        inbox.receive(batch_df, history_df)
        append_to_silver(inbox, silver)
    return append_report(inbox, silver)


DELIVERY_OUTCOMES_SQL = f"""
SELECT *, ((SELECT count(*) FROM {VALID_TRIPS}) + sum(appended_rows) OVER (ORDER BY delivery_date))::BIGINT
    AS silver_rows_after
FROM (
    SELECT delivery_date, count(*) AS delivered_rows, count(*) FILTER (is_resent) AS resent_rows,
        count(*) FILTER (NOT is_resent AND NOT is_valid) AS rejected_rows,
        count(*) FILTER (NOT is_resent AND is_valid) AS appended_rows
    FROM {_FLAGGED_DELIVERIES} GROUP BY ALL)"""


def silver_month_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill one month of silver with late-arriving trips, and return monthly trip counts before and after."""
    lake = create_lake(spark)
    bronze_df = bronze_rows(spark, sf_dir)
    store_silver(bronze_df, lake.silver)
    silver = open_silver_layer(spark, lake.silver)
    month_cols = columns(pickup_year=f"year({PICKUP})", pickup_month="pickup_month")
    before_df = materialize(
        silver.read().groupBy(*month_cols).agg(*columns(trips_before="count(*)"))
    )
    maintenance.backfill_month(
        silver, bronze_df, read_table(spark, sf_dir, "trip_deliveries"), *BACKFILL_MONTH
    )
    after_df = (
        silver.read()
        .groupBy(*month_cols)
        .agg(*columns(trips_after="count(*)", revenue=sum_money("total_amount")))
    )
    agg_exprs = columns(
        trips_before="coalesce(sum(trips_before), 0)",
        trips_after="sum(trips_after)",
        revenue_after=rounded_sum("revenue"),
    )
    return (
        union_by_name([before_df, after_df])
        .groupBy("pickup_year", "pickup_month")
        .agg(*agg_exprs)
    )


BACKFILLED_MONTHS_SQL = f"""
SELECT year(pickup)::INT AS pickup_year, pickup_month, count(*) - count(delivery_date) AS trips_before,
    count(*) AS trips_after, {round2_sql("sum(total)")} AS revenue_after
FROM {_OLD_AND_NEW_TRIPS}
WHERE delivery_date IS NULL OR date_trunc('month', pickup) = DATE '2024-02-01' GROUP BY ALL"""


def daily_summary_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the daily summary, upsert the aggregates of the delivered trips, and return the result."""
    lake = create_lake(spark)
    summary = RunningDailySummary(spark, lake.running_summary)
    inbox = Inbox(spark, lake.inbox)
    history_df = read_table(spark, sf_dir, "raw_trips")
    summary.start(history_df)
    inbox.receive(read_table(spark, sf_dir, "trip_deliveries"), history_df)
    summary.merge(inbox)
    return summary.read()


MERGED_DAILY_SUMMARY_SQL = f"""
SELECT {DAILY_SUMMARY_EXPRS},
    CASE count(delivery_date) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome
FROM {_OLD_AND_NEW_TRIPS} GROUP BY ALL"""


def gold_incremental_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally apply the deliveries to all four gold tables, and return their row, trip and revenue totals."""
    lake = create_lake(spark)
    history_df = read_table(spark, sf_dir, "raw_trips")
    inbox = Inbox(spark, lake.inbox)
    deliveries_df = read_table(spark, sf_dir, "trip_deliveries")
    for batch_df in (
        deliveries_df.filter(_first_half_predicate(deliveries_df, "delivery_date")),
        deliveries_df,
    ):
        inbox.receive(batch_df, history_df)
        update_gold(inbox, history_df, lake)
    return compute_table_totals(read_gold(spark, lake.gold))


UPDATED_GOLD_TOTALS_SQL = f"""
SELECT table_name, count(trips) AS row_count, coalesce(sum(trips), 0)::BIGINT AS total_trips,
    {round2_sql("coalesce(sum(revenue), 0)")} AS total_revenue
FROM (VALUES (7, 'hourly_stats'), (11, 'location_stats'), (13, 'payment_stats'), (14, 'daily_summary'))
    AS tables (grain, table_name)
LEFT JOIN (
    SELECT grouping(pickup_hour, pulocationid, payment_type_desc, trip_date) AS grain, count(*) AS trips,
        {round2_sql("sum(total)")} AS revenue
    FROM {_OLD_AND_NEW_TRIPS}
    GROUP BY GROUPING SETS (
        (pickup_month, pickup_day_of_week, pickup_hour), pulocationid, (pickup_month, payment_type_desc), trip_date)
) USING (grain) GROUP BY table_name"""


def delivery_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish deliveries that pass the quality checks, quarantine the rest, and return each delivery's status."""
    return DeliveryGate(spark, create_workspace(spark, "gate")).admit(
        read_table(spark, sf_dir, "trip_deliveries")
    )


DELIVERY_VERDICTS_SQL = f"""
SELECT delivery_date, count(*) AS delivered_rows, count(*) FILTER (is_valid) AS valid_trips,
    count(*) FILTER (is_valid AND payment_type BETWEEN 1 AND 6) AS coded_trips,
    if(5 * valid_trips >= 4 * delivered_rows AND 100 * coded_trips >= 99 * valid_trips, 'PASS', 'FAIL')
        AS status,
    if(status = 'PASS', valid_trips, 0) AS published_rows, if(status = 'PASS', 0, delivered_rows) AS held_rows
FROM {enriched_trips_sql("trip_deliveries")} GROUP BY delivery_date"""


def incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load deliveries through the quality gate and all layers in two runs, and reconcile row counts by pickup date."""
    refresh = IncrementalRefresh(spark, create_lake(spark))
    refresh.start(table_path(sf_dir, "raw_trips"), BATCH_LABEL)
    for end_date in (
        _get_midpoint_date(
            read_table(spark, sf_dir, "trip_deliveries"), "delivery_date"
        ),
        None,
    ):
        refresh.run(table_path(sf_dir, "trip_deliveries"), end_date)
    return refresh.account()


ROWS_BY_LAYER_SQL = f"""
WITH passing AS (
    FROM trip_deliveries SEMI JOIN (FROM ({DELIVERY_VERDICTS_SQL}) WHERE status = 'PASS') USING (delivery_date)
), placed AS (
    SELECT *, 'bronze' AS place FROM raw_trips
    UNION ALL BY NAME SELECT *, 'held' AS place FROM trip_deliveries ANTI JOIN passing USING (delivery_date)
    UNION ALL BY NAME SELECT *, if(EXISTS (FROM raw_trips earlier WHERE {_SAME_RECORD}) OR EXISTS (
        FROM passing earlier WHERE {_SAME_RECORD} AND earlier.delivery_date < delivered.delivery_date
    ), 'resent', 'bronze') AS place FROM passing delivered
), days AS (
    SELECT trip_date, count(*) FILTER (place = 'held') AS held_rows, count(*) FILTER (place = 'resent') AS resent_rows,
        count(*) FILTER (place = 'bronze') AS bronze_rows,
        count(*) FILTER (place = 'bronze' AND is_valid) AS silver_rows,
        {round2_sql("sum(total) FILTER (place = 'bronze' AND is_valid)")} AS revenue
    FROM {enriched_trips_sql("placed")} GROUP BY trip_date
), trends AS (
    SELECT trip_date, revenue AS daily_revenue,
        {round2_sql("avg(revenue) OVER (ORDER BY trip_date ROWS 6 PRECEDING)")} AS revenue_7day_avg
    FROM days WHERE silver_rows > 0 AND trip_date >= DATE '2024-01-01'
)
SELECT days.* EXCLUDE (revenue), silver_rows AS gold_trips, daily_revenue, revenue_7day_avg
FROM days LEFT JOIN trends ON days.trip_date = trends.trip_date"""


def lake_disaster_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore a backup to a new lake, resume loading there, roll back, and return monthly totals per version."""
    source_lake = create_lake(spark)
    restored_lake = create_lake(spark)
    backup_path = create_workspace(spark, "backup")
    deliveries_df = read_table(spark, sf_dir, "trip_deliveries")
    store_silver(bronze_rows(spark, sf_dir), source_lake.silver, versioned=True)
    pre_backup_df = deliveries_df.filter(f"delivery_date < {literal(BACKUP_DAY)}")
    load_deliveries(pre_backup_df, open_versioned_silver(spark, source_lake.silver))
    backup.back_up(spark, source_lake, backup_path)
    backup.recover(spark, backup_path, restored_lake)
    silver = open_versioned_silver(spark, restored_lake.silver)
    backup_version = silver.current().number
    load_deliveries(deliveries_df, silver)
    silver.rollback(backup_version)
    return maintenance.summarize_months_by_version(silver)


MONTHS_BY_VERSION_SQL = f"""
SELECT version_no, pickup_month, operation, count(*) AS trips, {round2_sql("sum(total)")} AS revenue
FROM (VALUES (1, 'load'), (2, 'append'), (3, 'append'), (4, 'rollback')) AS versions (version_no, operation)
JOIN (FROM {VALID_TRIPS} UNION ALL BY NAME FROM {valid("trip_deliveries")})
    ON delivery_date IS NULL OR version_no = 3 OR (version_no > 1 AND delivery_date < DATE '2024-04-09')
GROUP BY ALL"""


def trip_revisions_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change log into the current trips table in two chronological batches, and return the table."""
    revisions_df = read_table(spark, sf_dir, "trip_revisions")
    current_trips = CurrentTrips(spark, create_workspace(spark, "trips"))
    first_batch_predicate = _first_half_predicate(revisions_df, "revised_at")
    current_trips.apply(revisions_df.filter(first_batch_predicate))
    current_trips.apply(revisions_df.filter(f"NOT {first_batch_predicate}"))
    return current_trips.read()


CURRENT_TRIPS_SQL = f"""
SELECT trip_id, revision_id, revised_at, {TRIP_COLUMN_LIST}
FROM (FROM trip_revisions QUALIFY {_IS_LATEST}) WHERE change_type != 'void'"""


def trip_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the SCD Type 2 trip history, and return each version with its validity period and main amounts."""
    path = child(create_workspace(spark, "history"), "trip_history")
    selected_cols = ("pulocationid", "fare_amount", "tip_amount", "total_amount")
    history_df = store_trip_history(read_table(spark, sf_dir, "trip_revisions"), path)
    return history_df.drop(
        *(name for name in TRIP_COLUMNS if name not in selected_cols)
    )


TRIP_HISTORY_SQL = """
SELECT revision_id, trip_id, row_number() OVER in_order AS version_no, revised_at AS valid_from,
    lead(revised_at) OVER in_order AS valid_to, change_type = 'void' AS is_void,
    lead(revision_id) OVER in_order IS NULL AS is_current, pulocationid, fare_amount, tip_amount, total_amount
FROM (SELECT DISTINCT ON (revision_id) * FROM trip_revisions)
WINDOW in_order AS (PARTITION BY trip_id ORDER BY revised_at, revision_id)"""


def revenue_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare daily revenue as of the cutoff with revenue restated from the latest revisions."""
    return revisions.compute_revenue_restatement(
        read_table(spark, sf_dir, "trip_revisions"), RESTATEMENT_CUTOFF
    )


REVENUE_RESTATEMENT_SQL = f"""
WITH views AS (
    SELECT *, true AS is_then FROM trip_revisions WHERE revised_at < DATE '2024-03-01' QUALIFY {_IS_LATEST}
    UNION ALL SELECT *, false FROM trip_revisions QUALIFY {_IS_LATEST}
)
SELECT trip_date, count(*) FILTER (is_then) AS trips_then, count(*) FILTER (NOT is_then) AS trips_now,
    {round2_sql("sum(if(is_then, total, 0))")} AS revenue_then, {round2_sql("sum(if(is_then, 0, total))")} AS revenue_now,
    {round2_sql("revenue_now - revenue_then")} AS revenue_change
FROM {valid("views")} WHERE change_type != 'void' GROUP BY trip_date"""

"""Dashboard queries computed directly from the raw trips."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import dashboard
from meterlake.operators.gold import build_gold_tables
from meterlake.operators.marts import build_peak_hours, build_revenue_trends
from meterlake.queries import marts
from meterlake.queries.gold import HOURLY_STATS_SQL
from meterlake.queries.inputs import valid_trips
from meterlake.queries.shared_sql import round2_sql
from meterlake.sources.tables import read_table


def dashboard_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the overview KPIs: total trips, total revenue, average fare and busiest hour."""
    gold_tables = build_gold_tables(valid_trips(spark, sf_dir))
    hourly_df = gold_tables["hourly_stats"]
    return dashboard.headline_figures(
        build_revenue_trends(gold_tables["daily_summary"]),
        hourly_df,
        build_peak_hours(hourly_df),
    )


DASHBOARD_KPIS_SQL = f"""
WITH busiest AS (FROM ({marts.MART_PEAK_HOURS_SQL}) ORDER BY total_trips DESC, pickup_hour LIMIT 1)
SELECT coalesce(sum(total_trips), 0)::BIGINT AS total_trips,
    {round2_sql("coalesce(sum(daily_revenue), 0)")} AS total_revenue,
    (SELECT {round2_sql("avg(avg_fare)")} FROM ({HOURLY_STATS_SQL})) AS avg_fare,
    (SELECT pickup_hour FROM busiest) AS busiest_hour, (SELECT total_trips FROM busiest) AS busiest_hour_trips
FROM ({marts.MART_REVENUE_TRENDS_SQL})"""


def hourly_weekday_weekend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekday and weekend trip counts and the average weekday fare by hour."""
    return dashboard.weekday_weekend_hours(marts.mart_peak_hours(spark, sf_dir))


HOURLY_WEEKDAY_WEEKEND_SQL = f"""
WITH slots AS ({marts.MART_PEAK_HOURS_SQL})
SELECT pickup_hour, coalesce(workday.total_trips, 0) AS weekday_trips,
    coalesce(weekend.total_trips, 0) AS weekend_trips, workday.avg_fare AS weekday_avg_fare
FROM (FROM slots WHERE NOT is_weekend) workday
FULL JOIN (FROM slots WHERE is_weekend) weekend USING (pickup_hour)"""


def demand_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each demand level's share of trips, using both fixed thresholds and thresholds scaled to the input."""
    return dashboard.demand_mix(marts.mart_peak_hours(spark, sf_dir))


DEMAND_MIX_SQL = f"""
WITH hours AS (SELECT *, sum(total_trips) OVER () AS all_trips FROM ({marts.MART_PEAK_HOURS_SQL}))
SELECT cutoffs, demand_level, count(*) AS slots, sum(total_trips)::BIGINT AS total_trips,
    100 * sum(total_trips) / max(all_trips) AS share_pct
FROM (
    SELECT 'fixed' AS cutoffs, demand_level, total_trips, all_trips FROM hours
    UNION ALL
    SELECT 'scaled', CASE WHEN 10000 * total_trips > 350 * all_trips THEN 'Peak'
        WHEN 10000 * total_trips > 175 * all_trips THEN 'Moderate' ELSE 'Off-Peak' END, total_trips, all_trips
    FROM hours)
GROUP BY ALL"""


def daily_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily trips, revenue, rolling average revenue and active zones, flagging days when revenue fell."""
    return dashboard.daily_trend(marts.mart_revenue_trends(spark, sf_dir))


DAILY_TREND_SQL = f"""
SELECT trip_date, total_trips, daily_revenue, revenue_7day_avg, active_pickup_zones,
    revenue_day_over_day_pct < 0 AS is_down
FROM ({marts.MART_REVENUE_TRENDS_SQL})"""


def revenue_change_direction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the day-over-day percentage change in revenue and its direction."""
    return dashboard.revenue_changes(marts.mart_revenue_trends(spark, sf_dir))


REVENUE_CHANGE_DIRECTION_SQL = f"""
SELECT trip_date, revenue_day_over_day_pct, revenue_day_over_day_pct < 0 AS is_down
FROM ({marts.MART_REVENUE_TRENDS_SQL}) WHERE revenue_day_over_day_pct IS NOT NULL"""


def top_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 pickup zones by revenue."""
    return dashboard.top_zones(marts.mart_location_performance(spark, sf_dir))


TOP_ZONES_SQL = f"""
SELECT pu_location_id, (row_number() OVER (ORDER BY total_revenue DESC, pu_location_id))::INT AS revenue_rank,
    total_revenue
FROM ({marts.MART_LOCATION_PERFORMANCE_SQL}) QUALIFY revenue_rank <= 20"""


def tier_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the zone count, pickups and revenue for each value tier."""
    return dashboard.tier_distribution(marts.mart_location_performance(spark, sf_dir))


TIER_DISTRIBUTION_SQL = f"""
SELECT location_tier, count(*) AS zones, sum(total_pickups)::BIGINT AS total_pickups,
    {round2_sql("sum(total_revenue)")} AS total_revenue
FROM ({marts.MART_LOCATION_PERFORMANCE_SQL}) GROUP BY ALL"""


def zone_volume_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trip volume and revenue for each pickup zone, with its tier and name."""
    zone_stats_df = dashboard.zone_volume_revenue(
        marts.mart_location_performance(spark, sf_dir)
    )
    return dashboard.with_zone_names(
        zone_stats_df, read_table(spark, sf_dir, "zone_lookup")
    )


ZONE_VOLUME_REVENUE_SQL = f"""
SELECT pu_location_id, zone_name, borough, total_pickups, total_revenue, avg_fare, revenue_per_trip,
    location_tier
FROM ({marts.MART_LOCATION_PERFORMANCE_SQL}) LEFT JOIN zone_lookup ON locationid = pu_location_id"""


def payment_method_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total trips and average tip rate per payment method across all months."""
    return dashboard.payment_method_totals(marts.mart_payment_insights(spark, sf_dir))


PAYMENT_METHOD_TOTALS_SQL = f"""
SELECT payment_type_desc, sum(total_trips)::BIGINT AS total_trips, avg(tip_rate_pct) AS avg_tip_rate_pct
FROM ({marts.MART_PAYMENT_INSIGHTS_SQL}) GROUP BY ALL"""


def payment_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly market share and revenue, pivoted by payment method."""
    return dashboard.payment_monthly(marts.mart_payment_insights(spark, sf_dir))


PAYMENT_MONTHLY_SQL = f"""
SELECT pickup_month,
    coalesce(shares['Credit Card'], 0) AS card_share_pct, coalesce(shares['Cash'], 0) AS cash_share_pct,
    coalesce(shares['No Charge'], 0) AS no_charge_share_pct,
    coalesce(shares['Dispute'], 0) AS dispute_share_pct, coalesce(shares['Unknown'], 0) AS unknown_share_pct,
    coalesce(revenues['Credit Card'], 0) AS card_revenue, coalesce(revenues['Cash'], 0) AS cash_revenue,
    coalesce(revenues['No Charge'], 0) AS no_charge_revenue,
    coalesce(revenues['Dispute'], 0) AS dispute_revenue, coalesce(revenues['Unknown'], 0) AS unknown_revenue
FROM (
    SELECT pickup_month, map_from_entries(list((payment_type_desc, market_share_pct))) AS shares,
        map_from_entries(list((payment_type_desc, total_revenue))) AS revenues
    FROM ({marts.MART_PAYMENT_INSIGHTS_SQL}) GROUP BY ALL)"""

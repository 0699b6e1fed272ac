"""Metrics and chart series for the dashboard pages, computed from the gold tables and marts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import explode_rows, columns, literal
from meterlake.functions.features import PAYMENT_LABELS, UNKNOWN
from meterlake.functions.numeric import percent, round2, rounded_sum
from meterlake.operators.combine import union_by_name
from meterlake.operators.marts import demand_level

# Maps each output column prefix to its payment method label.
_METHOD_PREFIXES = {
    "card": PAYMENT_LABELS[1],
    "cash": PAYMENT_LABELS[2],
    "no_charge": PAYMENT_LABELS[3],
    "dispute": PAYMENT_LABELS[4],
    "unknown": UNKNOWN,
}


def compute_trend_totals(trends: DataFrame) -> DataFrame:
    """Return one row with total trips and revenue for the whole trend period."""
    return trends.agg(
        *columns(
            total_trips="coalesce(sum(total_trips), 0)",
            total_revenue=rounded_sum("daily_revenue"),
        )
    )


def compute_unweighted_avg_fare(hourly: DataFrame) -> DataFrame:
    """Return one row with the mean of the hourly average fares, not weighted by trip count."""
    return hourly.agg(*columns(avg_fare=round2("avg(double(avg_fare))")))


def busiest_hour(peak_hours: DataFrame) -> DataFrame:
    """Return the weekday or weekend hour with the most trips, breaking ties by earliest hour."""
    return (
        peak_hours.orderBy(F.desc("total_trips"), "pickup_hour")
        .limit(1)
        .selectExpr("pickup_hour AS busiest_hour", "total_trips AS busiest_hour_trips")
    )


def headline_figures(
    trends: DataFrame, hourly: DataFrame, peak_hours: DataFrame
) -> DataFrame:
    """Return exactly one row with the overview KPIs: totals, average fare and busiest hour."""
    kpis = union_by_name(
        [
            compute_trend_totals(trends),
            compute_unweighted_avg_fare(hourly),
            busiest_hour(peak_hours),
        ]
    )
    return kpis.agg(*columns(**{name: f"max({name})" for name in kpis.columns}))


def weekday_weekend_hours(peak_hours: DataFrame) -> DataFrame:
    """Return weekday trips, weekend trips and the average weekday fare by hour."""
    metrics = columns(
        weekday_trips="sum(if(is_weekend, 0, total_trips))",
        weekend_trips="sum(if(is_weekend, total_trips, 0))",
        weekday_avg_fare="max(avg_fare) FILTER (WHERE NOT is_weekend)",
    )
    return peak_hours.groupBy("pickup_hour").agg(*metrics).orderBy("pickup_hour")


def demand_mix(
    peak_hours: DataFrame,
    peak_pct: Decimal = Decimal("3.5"),
    moderate_pct: Decimal = Decimal("1.75"),
) -> DataFrame:
    """Compute each demand level's share of trips under the mart's 'fixed' thresholds and under 'scaled' ones.

    The scaled thresholds are percentages of total trips, so they work for any data volume.
    """
    scaled_level = demand_level(
        "100 * total_trips", f"{peak_pct} * all_trips", f"{moderate_pct} * all_trips"
    )
    levels = explode_rows(
        [
            {"cutoffs": "'fixed'", "demand_level": "demand_level"},
            {"cutoffs": "'scaled'", "demand_level": scaled_level},
        ]
    )
    metrics = columns(
        slots="count(*)",
        total_trips="sum(total_trips)",
        share_pct=percent("sum(total_trips)", "max(all_trips)"),
    )
    return (
        peak_hours.selectExpr(
            "total_trips", "demand_level", "sum(total_trips) OVER () AS all_trips"
        )
        .selectExpr("total_trips", "all_trips", levels)
        .groupBy("cutoffs", "demand_level")
        .agg(*metrics)
    )


def daily_trend(trends: DataFrame) -> DataFrame:
    """Return the daily series ordered by date. ``is_down`` flags a revenue drop of at least 1% after rounding."""
    return trends.selectExpr(
        "trip_date",
        "total_trips",
        "daily_revenue",
        "revenue_7day_avg",
        "active_pickup_zones",
        "revenue_day_over_day_pct < 0 AS is_down",
    ).orderBy("trip_date")


def revenue_changes(trends: DataFrame) -> DataFrame:
    """Return the non-null day-over-day revenue changes and their direction, ordered by date."""
    return (
        trends.filter("revenue_day_over_day_pct IS NOT NULL")
        .selectExpr(
            "trip_date",
            "revenue_day_over_day_pct",
            "revenue_day_over_day_pct < 0 AS is_down",
        )
        .orderBy("trip_date")
    )


def top_zones(locations: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` zones by revenue, ranked from 1, breaking ties by smallest id."""
    return (
        locations.orderBy(F.desc("total_revenue"), "pu_location_id")
        .limit(count)
        .selectExpr(
            "pu_location_id",
            "row_number() OVER (ORDER BY total_revenue DESC, pu_location_id) AS revenue_rank",
            "total_revenue",
        )
    )


def tier_distribution(performance: DataFrame) -> DataFrame:
    """Aggregate zone count, pickups and revenue by value tier, ordered by descending zone count."""
    metrics = columns(
        zones="count(*)",
        total_pickups="sum(total_pickups)",
        total_revenue=rounded_sum("total_revenue"),
    )
    return (
        performance.groupBy("location_tier")
        .agg(*metrics)
        .orderBy(F.desc("zones"), "total_revenue")
    )


def zone_volume_revenue(performance: DataFrame) -> DataFrame:
    """Return the trip volume, revenue metrics and tier of each pickup zone."""
    return performance.selectExpr(
        "pu_location_id",
        "total_pickups",
        "total_revenue",
        "avg_fare",
        "revenue_per_trip",
        "location_tier",
    )


def with_zone_names(zone_metrics: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the zone name and borough after the pickup zone id. Both are null for zones missing from the lookup."""
    lookup = zones.selectExpr("locationid AS pu_location_id", "zone_name", "borough")
    metric_cols = [name for name in zone_metrics.columns if name != "pu_location_id"]
    return zone_metrics.join(lookup, "pu_location_id", "left").selectExpr(
        *lookup.columns, *metric_cols
    )


def payment_method_totals(insights: DataFrame) -> DataFrame:
    """Return total trips and the unweighted mean monthly tip rate per payment method, lowest rate first."""
    return (
        insights.groupBy("payment_type_desc")
        .agg(
            *columns(
                total_trips="sum(total_trips)", avg_tip_rate_pct="avg(tip_rate_pct)"
            )
        )
        .orderBy(F.asc_nulls_last("avg_tip_rate_pct"), "payment_type_desc")
    )


def payment_monthly(insights: DataFrame) -> DataFrame:
    """Pivot each payment method's share and revenue into one row per month, using 0 for methods with no trips."""
    pivot_exprs = {
        f"{prefix}_{suffix}": f"sum(if(payment_type_desc = {literal(label)}, {measure}, 0))"
        for suffix, measure in (
            ("share_pct", "market_share_pct"),
            ("revenue", "total_revenue"),
        )
        for prefix, label in _METHOD_PREFIXES.items()
    }
    return (
        insights.groupBy("pickup_month")
        .agg(*columns(**pivot_exprs))
        .orderBy("pickup_month")
    )

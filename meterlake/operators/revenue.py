"""Revenue analysis beyond the gold tables: zone trends, a cube, net revenue, deciles and year-over-year change."""

from pyspark.sql import DataFrame

from meterlake.functions.expressions import columns, literal
from meterlake.functions.features import PICKUP_DATE
from meterlake.functions.numeric import finite, percent, round2, rounded_sum, sum_money
from meterlake.functions.rules import STANDARD_RULES, Period, TripRules
from meterlake.operators.combine import broadcast_if_small, union_by_name
from meterlake.operators.quantiles import rank_values_in_bands
from meterlake.schemas import DROPOFF, PICKUP, ROUTE_KEYS


def compute_zone_revenue_trends(silver_df: DataFrame, period: Period) -> DataFrame:
    """Return rolling, cumulative and week-over-week revenue by date for each zone with pickups in the period.

    Each zone's daily totals are collected into one map, bounded by the period length, and then expanded over a
    date spine so that every date in the period has a row.
    """
    date_spine_expr = (
        f"explode(sequence({literal(period.first)}, {literal(period.last)}))"
    )
    daily_df = (
        silver_df.filter(period.holds())
        .groupBy("pulocationid", *columns(trip_date=PICKUP_DATE))
        .agg(*columns(trips="count(*)", revenue=rounded_sum("total_amount")))
        .groupBy("pulocationid")
        .agg(
            *columns(
                days="map_from_entries(collect_list(struct(trip_date, struct(trips, revenue))))"
            )
        )
        .selectExpr("*", f"{date_spine_expr} AS trip_date")
        .selectExpr(
            "pulocationid",
            "trip_date",
            "coalesce(days[trip_date].trips, 0) AS trips",
            "coalesce(days[trip_date].revenue, 0) AS revenue",
        )
    )
    zone_window = "PARTITION BY pulocationid ORDER BY trip_date"
    prior_week_expr = f"lag(revenue, 7) OVER ({zone_window})"
    trend_cols = columns(
        revenue_7day_avg=round2(f"avg(revenue) OVER ({zone_window} ROWS 6 PRECEDING)"),
        revenue_to_date=round2(
            f"sum(revenue) OVER ({zone_window} ROWS UNBOUNDED PRECEDING)"
        ),
        week_over_week_pct=round2(
            percent(f"revenue - {prior_week_expr}", prior_week_expr)
        ),
    )
    return daily_df.select("*", *trend_cols)


def build_revenue_cube(silver_df: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by month, vendor, payment method and time of day, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask (8, 4, 2 and 1 in dimension order), which distinguishes a subtotal from
    a null vendor. Trips are pre-aggregated by zone first, so the cube's 16x row expansion applies only to those totals.
    """
    dimensions = ["month_start", "vendorid", "payment_type_desc", "time_of_day"]
    zone_totals_df = (
        silver_df.selectExpr("*", f"trunc({PICKUP_DATE}, 'month') AS month_start")
        .groupBy(*dimensions, "pulocationid")
        .agg(
            *columns(
                trips="count(*)",
                revenue=sum_money("total_amount"),
                fare="sum(fare_amount)",
            )
        )
    )
    aggregates = {
        "trips": "sum(trips)",
        "revenue": rounded_sum("revenue"),
        "avg_fare": "sum(fare) / sum(trips)",
        "pickup_zones": "count(DISTINCT pulocationid)",
    }
    cube_df = zone_totals_df.cube(*dimensions).agg(
        *columns(rolled_up="int(grouping_id())", **aggregates)
    )
    return cube_df.selectExpr("rolled_up", *dimensions, *aggregates)


def net_revenue(trips_df: DataFrame, rules: TripRules = STANDARD_RULES) -> DataFrame:
    """Compute daily revenue net of valid trips cancelled by reversals.

    A reversal is a record with a negative total. It cancels one valid trip with the same vendor, timestamps and
    zones and the opposite total. Both are counted by that match key, which avoids a pairwise join. Trips whose key
    hash matches no reversal are aggregated by date only, map-side if the reversal hashes can be broadcast.
    """
    match_key = f"struct(vendorid, {PICKUP}, {DROPOFF}, {', '.join(ROUTE_KEYS)}, abs(total_amount) AS amount)"
    is_reversal = f"{finite('total_amount')} < 0"
    hashed_df = trips_df.filter(f"{PICKUP} IS NOT NULL").selectExpr(
        "*", f"xxhash64({match_key}) AS bill_hash"
    )
    reversal_hashes_df = (
        hashed_df.filter("total_amount < 0")
        .selectExpr("bill_hash", "true AS is_disputed")
        .distinct()
    )
    charges_df = (
        hashed_df.filter(f"{is_reversal} OR {rules.is_valid}")
        .join(broadcast_if_small(reversal_hashes_df), "bill_hash", "left")
        .groupBy(
            *columns(trip_date=PICKUP_DATE, bill=f"if(is_disputed, {match_key}, NULL)")
        )
        .agg(
            *columns(
                charged="count_if(total_amount > 0)",
                reversed="count_if(total_amount < 0)",
                gross=sum_money("greatest(total_amount, 0)"),
            )
        )
    )
    daily_df = charges_df.groupBy("trip_date").agg(
        *columns(
            trips="sum(charged)",
            reversals="sum(reversed)",
            cancelled_trips="sum(least(charged, reversed))",
            gross_revenue=rounded_sum("gross"),
            cancelled_revenue=rounded_sum("least(charged, reversed) * bill.amount"),
        )
    )
    return daily_df.selectExpr(
        "*", f"{round2('gross_revenue - cancelled_revenue')} AS net_revenue"
    )


def compute_value_deciles(silver_df: DataFrame) -> DataFrame:
    """Summarize trips in equal-count deciles by total amount, assigning any remainder to the lowest deciles.

    Individual trips are never sorted: each distinct total covers a rank range, which is split across the deciles
    it overlaps.
    """

    def last_rank_expr(decile: str) -> str:
        return f"(({decile}) * (group_rows div 10) + least({decile}, group_rows % 10))"

    overlap_expr = (
        f"least(last_rank, {last_rank_expr('decile')})"
        f" - greatest(last_rank - occurrences, {last_rank_expr('decile - 1')})"
    )
    histogram = silver_df.groupBy(*columns(value="total_amount")).agg(
        *columns(occurrences="count(*)")
    )
    aggregates = columns(
        trips="sum(trips)",
        min_total="min(value)",
        max_total="max(value)",
        revenue=rounded_sum("trips * value"),
    )
    deciles_df = (
        rank_values_in_bands(histogram)
        .selectExpr("*", "explode(sequence(1, 10)) AS decile")
        .selectExpr("decile", "value", f"{overlap_expr} AS trips")
        .filter("trips > 0")
        .groupBy("decile")
        .agg(*aggregates)
    )
    share_expr = percent("revenue", "sum(revenue) OVER ()")
    return deciles_df.selectExpr("*", f"{share_expr} AS revenue_share_pct").orderBy(
        "decile"
    )


def compute_zone_year_over_year(
    prior_df: DataFrame, current_df: DataFrame, year: int
) -> DataFrame:
    """Compare each zone's monthly trips, revenue and market share in ``year`` with the prior year.

    Both DataFrames must contain valid trips. Trips dated outside their input's year come from reset meter clocks
    and are excluded.
    """

    def select_year(silver_df: DataFrame, suffix: str, pickup_year: int) -> DataFrame:
        return silver_df.filter(Period.year(pickup_year).holds()).selectExpr(
            "bigint(pulocationid) AS pulocationid",
            "pickup_month",
            f"total_amount AS total_{suffix}",
        )

    def share_expr(trips_col: str) -> str:
        return percent(trips_col, f"sum({trips_col}) OVER (PARTITION BY pickup_month)")

    aggregates = columns(
        trips_before="count(total_before)",
        trips_now="count(total_now)",
        revenue_before=rounded_sum("total_before"),
        revenue_now=rounded_sum("total_now"),
    )
    comparison_cols = columns(
        revenue_change_pct=round2(
            percent("revenue_now - revenue_before", "revenue_before")
        ),
        share_before_pct=share_expr("trips_before"),
        share_now_pct=share_expr("trips_now"),
    )
    combined_df = union_by_name(
        [
            select_year(prior_df, "before", year - 1),
            select_year(current_df, "now", year),
        ]
    )
    return (
        combined_df.groupBy("pulocationid", "pickup_month")
        .agg(*aggregates)
        .select("*", *comparison_cols)
    )


def decompose_revenue_change(zone_months_df: DataFrame) -> DataFrame:
    """Decompose each month's revenue change from :func:`compute_zone_year_over_year` into three additive effects.

    ``volume_effect`` comes from the trip count, ``zone_mix_effect`` from trips shifting to higher- or lower-priced
    zones, and ``price_effect`` from the average trip total within zones. Only months with trips in both years
    are returned.
    """
    at_prior_prices_expr = (
        "coalesce(trips_now * try_divide(revenue_before, trips_before), revenue_now)"
    )
    totals = {name: f"sum({name})" for name in ("trips_before", "trips_now")}
    totals |= {name: rounded_sum(name) for name in ("revenue_before", "revenue_now")}
    at_prior_mix_expr = "trips_now * try_divide(revenue_before, trips_before)"
    effect_cols = columns(
        volume_effect=f"{at_prior_mix_expr} - revenue_before",
        zone_mix_effect=f"at_old_prices - {at_prior_mix_expr}",
        price_effect="revenue_now - at_old_prices",
    )
    return (
        zone_months_df.groupBy("pickup_month")
        .agg(*columns(**totals, at_old_prices=f"sum({at_prior_prices_expr})"))
        .filter("trips_before > 0 AND trips_now > 0")
        .select("pickup_month", *totals, *effect_cols)
    )

"""Fleet location and utilization metrics.

These interval, as-of and proximity queries avoid self-joins on trips. Trips are pre-aggregated per second and
windows are partitioned by time block. A window partition therefore has at most one row per second it covers,
regardless of skew by zone, route or timestamp.
"""

from pyspark.sql import DataFrame

from meterlake.functions.clock import DAY, HOUR, clock_time, floor_to
from meterlake.functions.expressions import explode_rows, columns
from meterlake.functions.features import DROPOFF_SECOND, PICKUP_SECOND
from meterlake.functions.numeric import percent
from meterlake.schemas import ROUTE_KEYS


def count_concurrent_trips(silver_df: DataFrame) -> DataFrame:
    """Return the active trip count, occupied seconds and peak concurrency for each clock hour.

    Trips are split at hour boundaries so that the sweep line can process each hour independently.
    """
    hours_expr = f"sequence({floor_to('starts', HOUR)}, ends - 1, {HOUR})"
    boundary_events_expr = explode_rows(
        [
            {"second": "greatest(starts, hour)", "change": "1"},
            {"second": f"least(ends, hour + {HOUR})", "change": "-1"},
        ]
    )
    active_trips_expr = (
        "sum(change) OVER (PARTITION BY hour ORDER BY second ROWS UNBOUNDED PRECEDING)"
    )
    aggregates = columns(
        hour_start=clock_time("hour"),
        trips_under_way="sum(entering)",
        occupied_seconds="sum(change * (hour - second))",
        peak_trips="max(under_way)",
    )
    return (
        silver_df.selectExpr(f"{PICKUP_SECOND} AS starts", f"{DROPOFF_SECOND} AS ends")
        .selectExpr("*", f"explode({hours_expr}) AS hour")
        .selectExpr("hour", boundary_events_expr)
        .groupBy("hour", "second")
        .agg(*columns(entering="count_if(change > 0)", change="sum(change)"))
        .selectExpr("*", f"{active_trips_expr} AS under_way")
        .groupBy("hour")
        .agg(*aggregates)
        .drop("hour")
    )


def compute_zone_flow_balance(silver_df: DataFrame) -> DataFrame:
    """Return net inflow (drop-offs minus pickups) per zone and clock hour, with a running total per calendar day."""
    zone_day_window = f"PARTITION BY locationid, {floor_to('second', DAY)} ORDER BY second ROWS UNBOUNDED PRECEDING"
    return _count_zone_traffic(silver_df, HOUR).selectExpr(
        "locationid",
        f"{clock_time('second')} AS hour_start",
        "pickups",
        "dropoffs",
        "dropoffs - pickups AS net_inflow",
        f"sum(dropoffs - pickups) OVER ({zone_day_window}) AS day_balance",
    )


def compute_next_pickup_wait(
    silver_df: DataFrame, max_wait_seconds: int = HOUR
) -> DataFrame:
    """Summarize the wait from a drop-off to the next pickup in the same zone, by zone and hour of day.

    The average and maximum wait include only drop-offs followed by a pickup within ``max_wait_seconds``.
    """
    later_window = "PARTITION BY locationid, block ORDER BY second DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    waits_df = (
        _assign_overlapping_blocks(
            _count_zone_traffic(silver_df, 1), look_back=0, look_ahead=max_wait_seconds
        )
        .selectExpr(
            "*",
            f"min(if(pickups > 0, second, NULL)) OVER ({later_window}) - second AS wait",
        )
        .filter("is_own_block AND dropoffs > 0")
    )
    wait_filter = f"FILTER (WHERE wait <= {max_wait_seconds})"
    group_keys = columns(
        dolocationid="locationid", dropoff_hour=f"int(pmod(second, {DAY}) div {HOUR})"
    )
    return waits_df.groupBy(*group_keys).agg(
        *columns(
            dropoffs="sum(dropoffs)",
            followed_dropoffs=f"coalesce(sum(dropoffs) {wait_filter}, 0)",
            avg_wait_seconds=f"sum(wait * dropoffs) {wait_filter} / sum(dropoffs) {wait_filter}",
            max_wait_seconds=f"max(wait) {wait_filter}",
        )
    )


def poolable_trips(silver_df: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Count trips per pickup zone that start within ``max_gap_seconds`` of another trip on the same route.

    Pairs are counted without being materialized: trips starting in the same second pair with each other and
    with earlier trips within the gap.
    """
    route_window = f"PARTITION BY {', '.join(ROUTE_KEYS)}, block ORDER BY second"

    def cumulative_trips_expr(seconds_ago: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {seconds_ago} PRECEDING"
        return f"coalesce(sum(departures) OVER ({route_window} {frame}), 0)"

    departures_df = silver_df.groupBy(*ROUTE_KEYS, *columns(second=PICKUP_SECOND)).agg(
        *columns(departures="count(*)")
    )
    neighbour_cols = columns(
        just_before=f"{cumulative_trips_expr(1)} - {cumulative_trips_expr(max_gap_seconds + 1)}",
        followed=f"lead(second) OVER ({route_window}) - second <= {max_gap_seconds}",
    )
    aggregates = columns(
        trips="sum(departures)",
        poolable_trips="sum(if(departures > 1 OR just_before > 0 OR followed, departures, 0))",
        partner_pairs="sum(departures * (departures - 1) div 2 + departures * just_before)",
    )
    return (
        _assign_overlapping_blocks(
            departures_df, look_back=max_gap_seconds, look_ahead=max_gap_seconds
        )
        .select("*", *neighbour_cols)
        .filter("is_own_block")
        .groupBy("pulocationid")
        .agg(*aggregates)
        .selectExpr("*", f"{percent('poolable_trips', 'trips')} AS poolable_pct")
    )


def _count_zone_traffic(silver_df: DataFrame, bucket_seconds: int) -> DataFrame:
    """Count pickups and drop-offs per zone and time bucket. The ``second`` column holds the bucket start."""
    events_expr = explode_rows(
        [
            {
                "locationid": "pulocationid",
                "moment": PICKUP_SECOND,
                "is_pickup": "true",
            },
            {
                "locationid": "dolocationid",
                "moment": DROPOFF_SECOND,
                "is_pickup": "false",
            },
        ]
    )
    return (
        silver_df.selectExpr(events_expr)
        .groupBy("locationid", *columns(second=floor_to("moment", bucket_seconds)))
        .agg(
            *columns(pickups="count_if(is_pickup)", dropoffs="count_if(NOT is_pickup)")
        )
    )


def _assign_overlapping_blocks(
    df: DataFrame, look_back: int, look_ahead: int
) -> DataFrame:
    """Assign each row to its daily ``block`` and replicate it to blocks whose look-back or look-ahead covers it."""
    blocks_expr = f"sequence({floor_to(f'(second - {look_ahead})', DAY)}, second + {look_back}, {DAY})"
    replicated_df = df.selectExpr("*", f"explode({blocks_expr}) AS block")
    return replicated_df.selectExpr(
        "*", f"block = {floor_to('second', DAY)} AS is_own_block"
    )

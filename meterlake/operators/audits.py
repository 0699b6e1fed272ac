"""Data quality audits covering rejected rows, issues that remain after cleaning and cross-layer reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from meterlake.functions.expressions import columns, fails, literal
from meterlake.functions.features import PICKUP_DATE
from meterlake.functions.numeric import (
    percent,
    round2,
    rounded_sum,
    sum_money,
    to_cents,
)
from meterlake.functions.rules import STANDARD_RULES, Period, TripRules
from meterlake.operators.combine import union_by_name
from meterlake.schemas import PICKUP

# The charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def audit_cleaning_stages(
    trips: DataFrame, rules: TripRules = STANDARD_RULES
) -> DataFrame:
    """Return a one-row summary of how many rows each of the two cleaning stages removes."""
    counts = trips.agg(
        *columns(
            rows_before="count(*)",
            rows_after_cleaning=f"count_if({rules.is_clean})",
            silver_rows=f"count_if({rules.is_valid})",
        )
    )
    rows_removed = "rows_before - rows_after_cleaning"
    return counts.selectExpr(
        "rows_before",
        "rows_after_cleaning",
        f"{rows_removed} AS rows_removed",
        f"{round2(percent(rows_removed, 'rows_before'))} AS removed_pct",
        "rows_after_cleaning - silver_rows AS rows_implausible",
        "silver_rows",
    )


def count_vendor_violations(
    trips: DataFrame, period: Period, rules: TripRules = STANDARD_RULES
) -> DataFrame:
    """Count rule violations by vendor and pickup date. A row is counted once for each rule it violates.

    ``outside_period`` flags null dates and dates outside the period, which are caused by meter clock resets.
    """
    rules_by_name = rules.cleaning | rules.plausibility
    rule_names = ("fare", "distance", "total", "passengers", "zones", "duration")
    metrics = columns(
        outside_period=fails(
            f"pickup_date BETWEEN {literal(period.first)} AND {literal(period.last)}"
        ),
        total_rows="count(*)",
        valid_trips=f"count_if({rules.is_valid})",
        **{
            f"bad_{name}": f"count_if({fails(rules_by_name[name])})"
            for name in rule_names
        },
        too_fast=f"count_if(NOT ({rules_by_name['speed']}))",
    )
    return (
        trips.selectExpr("*", f"{PICKUP_DATE} AS pickup_date")
        .groupBy("vendorid", "pickup_date")
        .agg(*metrics)
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add a ``copies`` count. Partial aggregation combines duplicates before the shuffle."""
    return df.groupBy(*df.columns).agg(*columns(copies="count(*)"))


def summarize_billing_discrepancies(silver: DataFrame) -> DataFrame:
    """Summarize differences between ``total_amount`` and the sum of charges, by vendor and payment type."""
    charges_cents = " + ".join(
        f"coalesce({to_cents(name)}, 0)" for name in CHARGE_COLUMNS
    )
    metrics = columns(
        trips="count(*)",
        overbilled_trips="count_if(gap > 0)",
        underbilled_trips="count_if(gap < 0)",
        net_gap_cents="sum(gap)",
        max_abs_gap_cents="max(abs(gap))",
    )
    gaps = silver.selectExpr(
        "vendorid",
        "payment_type",
        f"{to_cents('total_amount')} - ({charges_cents}) AS gap",
    )
    return gaps.groupBy("vendorid", "payment_type").agg(*metrics)


def reconcile_layers(
    bronze: DataFrame,
    silver: DataFrame,
    gold: Mapping[str, DataFrame],
    trends: DataFrame,
) -> DataFrame:
    """Return one row per month with each layer's trip count and the silver and gold revenue."""

    def aggregate_by_month(df: DataFrame, **metrics: str) -> DataFrame:
        return df.groupBy("pickup_month").agg(*columns(**metrics))

    def sum_or_zero(column: str) -> str:
        return f"coalesce(sum({column}), 0)"

    layer_metrics = union_by_name(
        [
            aggregate_by_month(
                bronze.selectExpr(f"month({PICKUP}) AS pickup_month"),
                bronze_rows="count(*)",
            ),
            aggregate_by_month(
                silver, silver_rows="count(*)", silver_revenue=sum_money("total_amount")
            ),
            gold["hourly_stats"].selectExpr(
                "pickup_month", "total_trips AS hourly_trips"
            ),
            gold["payment_stats"].selectExpr(
                "pickup_month", "total_trips AS payment_trips"
            ),
            gold["daily_summary"].selectExpr(
                "pickup_month", "total_trips AS daily_trips", "daily_revenue"
            ),
            trends.selectExpr("pickup_month", "total_trips AS trend_trips"),
        ]
    )
    return aggregate_by_month(
        layer_metrics,
        bronze_rows=sum_or_zero("bronze_rows"),
        rejected_rows=f"{sum_or_zero('bronze_rows')} - {sum_or_zero('silver_rows')}",
        silver_rows=sum_or_zero("silver_rows"),
        hourly_trips=sum_or_zero("hourly_trips"),
        payment_trips=sum_or_zero("payment_trips"),
        daily_trips=sum_or_zero("daily_trips"),
        trend_trips=sum_or_zero("trend_trips"),
        silver_revenue=rounded_sum("silver_revenue"),
        gold_revenue=rounded_sum("daily_revenue"),
    )


def find_unreconciled_months(reconciliation: DataFrame) -> DataFrame:
    """Filter the :func:`reconcile_layers` output to months where a gold table's trip count differs from silver's."""
    return reconciliation.filter(
        "hourly_trips != silver_rows OR payment_trips != silver_rows OR daily_trips != silver_rows"
    )

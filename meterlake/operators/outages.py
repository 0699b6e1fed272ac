"""Detection of vendor outages: days on which most of a vendor's trips are missing from the gold tables."""

from pyspark.sql import DataFrame

from meterlake.functions.expressions import explode_rows, columns, literal
from meterlake.functions.features import PICKUP_DATE
from meterlake.functions.numeric import round2, sum_money
from meterlake.functions.rules import STANDARD_RULES, Period, TripRules

# Both causes use a binomial model: too few ``hits`` in a day's ``trials``, relative to the vendor's baseline rate
# over the whole period (``usual``). ``worth`` is the number of gold trips lost per missing hit.
_OUTAGE_CAUSES = (
    {
        "cause": "'silent'",
        "hits": "records",
        "trials": "day_records",
        "usual": "own_records / all_records",
        "expected": "try_divide(double(day_records - records) * own_records, all_records - own_records)",
        "worth": "valid_share",
    },
    {
        "cause": "'rejected'",
        "hits": "trips",
        "trials": "records",
        "usual": "valid_share",
        "expected": "records * valid_share",
        "worth": "1d",
    },
)


def detect_vendor_outages(
    trips_df: DataFrame,
    period: Period,
    min_sigmas: float = 4,
    rules: TripRules = STANDARD_RULES,
) -> DataFrame:
    """Find runs of consecutive days missing most of a vendor's valid trips, and estimate the lost trips and revenue.

    The ``cause`` is 'silent' if the vendor sent under half the records expected from the other vendors' volume that
    day, so a storm or holiday that affects all vendors equally is not an outage. It is 'rejected' if the vendor's
    validation pass rate is under half its baseline. Every run is reported. Small vendors can have such runs by
    chance, so ``sigmas`` gives the significance in standard deviations, using a likelihood-ratio test that remains
    reliable for small samples. Runs at or above ``min_sigmas`` are flagged ``beyond_chance``.
    """
    runs_df = (
        _aggregate_vendor_days(trips_df, period, rules)
        .selectExpr("*", explode_rows(_OUTAGE_CAUSES))
        .filter("2 * hits < expected")
        .selectExpr(
            "*",
            "trip_date - row_number() OVER (PARTITION BY vendorid, cause ORDER BY trip_date) AS run",
        )
    )
    llr_expr = f"{_log_likelihood_ratio_term('hits', 'trials * usual')} + {_log_likelihood_ratio_term('trials - hits', 'trials * (1 - usual)')}"
    aggregates = columns(
        first_date="min(trip_date)",
        last_date="max(trip_date)",
        trips="sum(trips)",
        missing_trips=round2("sum((expected - hits) * worth)"),
        missing_revenue=round2("sum((expected - hits) * worth * mean_total)"),
        sigmas=round2(f"sqrt(2 * ({llr_expr}))"),
    )
    outages_df = runs_df.groupBy("vendorid", "cause", "run").agg(*aggregates)
    return outages_df.selectExpr(
        "* EXCEPT (run)", f"sigmas >= {min_sigmas} AS beyond_chance"
    )


def _aggregate_vendor_days(
    trips_df: DataFrame, period: Period, rules: TripRules
) -> DataFrame:
    """Count each vendor's records and valid trips for every date in the period, with vendor and daily totals."""
    daily_aggregates = columns(
        records="count(*)",
        trips=f"count_if({rules.is_valid})",
        revenue=sum_money(f"if({rules.is_valid}, total_amount, 0)"),
    )
    vendor_aggregates = columns(
        own_records="sum(records)",
        valid_share="sum(trips) / sum(records)",
        mean_total="sum(revenue) / greatest(sum(trips), 1)",
        days="map_from_entries(collect_list(struct(trip_date, struct(records, trips))))",
    )
    day_window = "OVER (PARTITION BY trip_date)"
    return (
        trips_df.filter(f"vendorid IS NOT NULL AND {period.holds()}")
        .groupBy("vendorid", *columns(trip_date=PICKUP_DATE))
        .agg(*daily_aggregates)
        .groupBy("vendorid")
        .agg(*vendor_aggregates)
        .selectExpr(
            "*",
            f"explode(sequence({literal(period.first)}, {literal(period.last)})) AS trip_date",
        )
        .selectExpr(
            "* EXCEPT (days)",
            *(
                f"coalesce(days[trip_date].{name}, 0) AS {name}"
                for name in ("records", "trips")
            ),
        )
        .selectExpr(
            "*",
            f"sum(records) {day_window} AS day_records",
            f"sum(own_records) {day_window} AS all_records",
        )
    )


def _log_likelihood_ratio_term(observed: str, expected: str) -> str:
    """Return the SQL expression for one outcome's term in a run's log-likelihood ratio."""
    return f"if(sum({observed}) = 0, 0, sum({observed}) * ln(sum({observed}) / sum({expected})))"

"""Queries for model fitting, prediction and evaluation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.rules import Period
from meterlake.models import demand, tariff
from meterlake.models.anomalies import AnomalyModel
from meterlake.models.durations import DurationModel
from meterlake.models.fares import FareModel
from meterlake.models.holdout import TripModel, train_and_evaluate
from meterlake.models.tips import TipModel
from meterlake.queries.inputs import REPORTING_PERIOD, valid_trips
from meterlake.queries.shared_sql import VALID_TRIPS
from meterlake.schemas import DROPOFF, PICKUP, ROUTE_KEYS
from meterlake.sources.workspace import create_workspace

HOLDOUT_CUTOFF = datetime(2024, 3, 1)

# Two-predictor ordinary least squares (OLS), computed from the correlations within each group of trips.
OLS_AGG_EXPRS = """
    if(min(miles) < max(miles) AND min(trip_seconds) < max(trip_seconds), corr(miles, trip_seconds), NULL) AS r,
    (regr_slope(fare, miles) - regr_slope(fare, trip_seconds) * regr_slope(trip_seconds, miles))
        / nullif(1 - r * r, 0) AS per_mile,
    60 * (regr_slope(fare, trip_seconds) - per_mile * regr_slope(miles, trip_seconds)) AS per_minute,
    avg(fare) - per_mile * avg(miles) - per_minute * avg(trip_duration_minutes) AS intercept"""
EXPECTED_FARE = "(intercept + per_mile * miles + per_minute * trip_duration_minutes)"


def fare_model_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the effective base fare, per-mile rate and per-minute rate for each pickup zone."""
    return tariff.fit_zone_tariffs(valid_trips(spark, sf_dir))


ZONE_TARIFFS_SQL = f"""
WITH metered AS (FROM {VALID_TRIPS} WHERE ratecodeid = 1), fits AS (
    SELECT pulocationid, {OLS_AGG_EXPRS} FROM metered GROUP BY pulocationid HAVING abs(r) <= 0.9999
)
SELECT pulocationid, count(*) AS trips, intercept, per_mile, per_minute,
    sqrt(avg((fare - {EXPECTED_FARE}) ** 2)) AS rmse
FROM metered LEFT JOIN fits USING (pulocationid) GROUP BY ALL HAVING trips >= 30"""


def fare_model_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly backtest errors for two fare models, each trained only on trips before the test week."""
    return tariff.backtest(valid_trips(spark, sf_dir), REPORTING_PERIOD.first)


WEEKLY_FARE_ERRORS_SQL = f"""
WITH metered AS (
    SELECT date_trunc('week', pickup)::DATE AS own_week, fare, miles, trip_seconds, trip_duration_minutes
    FROM {VALID_TRIPS} WHERE ratecodeid = 1 AND trip_date >= DATE '2024-01-01'
), training AS (
    FROM (SELECT DISTINCT own_week AS week_start FROM metered) JOIN metered ON own_week < week_start
), models AS (
    SELECT week_start, 'distance_time' AS model_name, count(*) AS train_trips, {OLS_AGG_EXPRS}
    FROM training GROUP BY week_start
    UNION ALL BY NAME
    SELECT week_start, 'distance' AS model_name, count(*) AS train_trips, 0 AS per_minute,
        regr_slope(fare, miles) AS per_mile, regr_intercept(fare, miles) AS intercept
    FROM training GROUP BY week_start
)
SELECT week_start, model_name, train_trips, count(*) AS test_trips, avg(abs(fare - {EXPECTED_FARE})) AS mae,
    sqrt(avg((fare - {EXPECTED_FARE}) ** 2)) AS rmse
FROM models JOIN metered ON own_week = week_start WHERE train_trips >= 100 GROUP BY ALL"""


def _predict_holdout(model: TripModel, spark: SparkSession, sf_dir: str) -> DataFrame:
    return train_and_evaluate(
        model,
        valid_trips(spark, sf_dir),
        HOLDOUT_CUTOFF,
        create_workspace(spark, "model"),
    ).predictions


def fare_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the fare for each holdout trip."""
    return _predict_holdout(FareModel(), spark, sf_dir)


def duration_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the duration of each holdout trip using only features available at pickup."""
    return _predict_holdout(DurationModel(), spark, sf_dir)


def tip_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the tip probability for each holdout trip paid by card."""
    return _predict_holdout(TipModel(), spark, sf_dir)


def zone_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast hourly pickups per zone for the last week of the reporting period, training on earlier weeks."""
    training_period = Period(
        REPORTING_PERIOD.first, REPORTING_PERIOD.last - timedelta(days=7)
    )
    return demand.forecast_next_week(valid_trips(spark, sf_dir), training_period)


def zone_demand_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group zones into four clusters by their weekday and weekend demand profiles."""
    return demand.cluster_zones(valid_trips(spark, sf_dir))


def trip_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an anomaly detection model and score each valid trip by its distance from typical trips."""
    silver_df = valid_trips(spark, sf_dir)
    model = AnomalyModel()
    model_path = create_workspace(spark, "model")
    model.train(silver_df, model_path)
    output_columns = {
        "vendorid",
        PICKUP,
        DROPOFF,
        *ROUTE_KEYS,
        "ratecodeid",
        "trip_distance",
        "fare_amount",
        "tip_amount",
    }
    return model.score(silver_df, model_path).drop(
        *(name for name in silver_df.columns if name not in output_columns)
    )

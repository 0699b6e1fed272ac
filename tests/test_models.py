"""Test the models against simple baselines on holdout trips, and on degenerate inputs that break a naive fit."""

import logging
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from meterlake.functions.rules import Period
from meterlake.models import tariff
from meterlake.models.anomalies import AnomalyModel
from meterlake.models.demand import cluster_zones, forecast_next_week
from meterlake.models.durations import DurationModel
from meterlake.models.fares import FareModel
from meterlake.models.holdout import train_and_evaluate
from meterlake.models.tips import TipModel
from meterlake.queries import predictions
from meterlake.queries.inputs import valid_trips
from meterlake.queries.predictions import HOLDOUT_CUTOFF
from meterlake.queries.shared_sql import VALID_TRIPS
from tests.building import MONDAY_NOON, silver, trip, values
from tests.comparing import assert_same_rows, run_sql

MODELS = [FareModel(), DurationModel(), TipModel()]
MARCH = datetime(2024, 3, 4, 12)


def table(data_dir, select, where="true"):
    return run_sql(data_dir, f"SELECT {select} FROM {VALID_TRIPS} WHERE {where}")


def make_metered_trips(count, seed=0, **overrides):
    """Generate trips with a fare of exactly $3.00 plus $2.50 per mile and $0.50 per minute."""
    rng = random.Random(seed)
    samples = [(rng.uniform(1.5, 2.5), rng.randrange(500, 700)) for _ in range(count)]
    return [
        trip(seconds=s, trip_distance=m, fare_amount=3 + 2.5 * m + s / 120) | overrides
        for m, s in samples
    ]


def test_zone_tariff_fit_recovers_coefficients_or_returns_null_if_singular(spark):
    collinear = [
        trip(seconds=100 * n, trip_distance=0.3 * n, pulocationid=3)
        for n in range(1, 31)
    ]
    rows = (
        make_metered_trips(30, pulocationid=1)
        + make_metered_trips(30, pulocationid=2, trip_distance=1.1)
        + collinear
    )
    rows += make_metered_trips(29, pulocationid=4) + make_metered_trips(
        5, pulocationid=1, ratecodeid=2, fare_amount=70.0
    )
    exact_fit, *singular_fits = sorted(
        map(tuple, tariff.fit_zone_tariffs(silver(spark, rows)).collect())
    )
    assert exact_fit == pytest.approx((1, 30, 3.0, 2.5, 0.5, 0.0), abs=1e-6)
    assert singular_fits == [
        (2, 30, None, None, None, None),
        (3, 30, None, None, None, None),
    ]


def test_singular_fit_returns_null_metrics_and_scores(spark, tmp_path):
    collinear = [
        trip(seconds=60 * n, trip_distance=0.3 * n, fare_amount=1.0 + n)
        for n in range(1, 101)
    ]
    trips_df = silver(
        spark, [*collinear, trip(MARCH, trip_distance=3.0, fare_amount=13.0)]
    )
    mae_by_model = dict(
        values(tariff.backtest(trips_df, date(2024, 1, 1)), "model_name", "mae")
    )
    assert mae_by_model == {"distance": pytest.approx(2.0), "distance_time": None}
    tariff.MeterTariff.train(silver(spark, collinear), str(tmp_path))
    scored_df = tariff.MeterTariff.load(spark, str(tmp_path)).score(trips_df)
    assert set(values(scored_df, "expected_fare", "suspicious")) == {(None, None)}


def test_fare_model_outperforms_linear_distance_baseline(spark, medium_tables, caplog):
    with caplog.at_level(logging.INFO, "meterlake"):
        result_df = predictions.fare_prediction(spark, medium_tables)
    input_df = result_df.drop("predicted_fare")
    assert_same_rows(
        input_df,
        table(medium_tables, ", ".join(input_df.columns), "pickup >= '2024-03-01'"),
    )
    baseline_coeffs = np.polyfit(
        *table(medium_tables, "miles, fare", "pickup < '2024-03-01'").columns, deg=1
    )
    holdout = result_df.toPandas()
    mae = np.abs(holdout.fare_amount - holdout.predicted_fare).mean()
    assert (
        mae
        <= 0.75
        * np.abs(
            holdout.fare_amount - np.polyval(baseline_coeffs, holdout.trip_distance)
        ).mean()
    )
    assert f"'mae': {str(mae)[:6]}" in caplog.text


def test_duration_model_outperforms_median_baseline(spark, medium_tables):
    result_df = predictions.duration_prediction(spark, medium_tables)
    select_list = "tpep_pickup_datetime, pulocationid, dolocationid, trip_seconds AS actual_seconds"
    assert_same_rows(
        result_df.drop("predicted_seconds"),
        table(medium_tables, select_list, "pickup >= '2024-03-01'"),
    )
    median = np.median(table(medium_tables, "trip_seconds", "pickup < '2024-03-01'")[0])
    holdout = result_df.toPandas()
    mae = np.abs(holdout.actual_seconds - holdout.predicted_seconds).mean(skipna=False)
    assert mae <= 0.75 * np.abs(holdout.actual_seconds - median).mean()


def test_tip_model_meets_auc_and_calibration_thresholds(spark, medium_tables):
    result_df = predictions.tip_likelihood(spark, medium_tables)
    select_list = ", ".join(result_df.columns[:-2]) + ", tip > 0 AS tipped"
    card_filter = "pickup >= '2024-03-01' AND payment_type = 1 AND tip IS NOT NULL"
    assert_same_rows(
        result_df.drop("tip_probability"),
        table(medium_tables, select_list, card_filter),
    )
    holdout = result_df.toPandas()
    num_pos = holdout.tipped.sum()
    num_neg = (~holdout.tipped).sum()
    auc = (
        holdout.tip_probability.rank()[holdout.tipped].sum()
        - num_pos * (num_pos + 1) / 2
    ) / (num_pos * num_neg)
    assert (
        auc >= 0.68
        and abs(holdout.tip_probability.mean() - holdout.tipped.mean()) <= 0.03
    )
    assert TipModel().errors(result_df)["auc"] == pytest.approx(auc, abs=1e-3)


@pytest.mark.parametrize("model", MODELS, ids=lambda model: type(model).__name__)
def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, model):
    training_rows = make_metered_trips(40) + make_metered_trips(
        10, seed=1, tip_amount=0.0, vendorid=2
    )
    label_overrides = (
        {"seconds": 3000}
        if isinstance(model, DurationModel)
        else {"fare_amount": 80.0, "tip_amount": 0.0}
    )
    original, modified = (
        train_and_evaluate(
            model,
            silver(spark, [*training_rows, holdout_trip]),
            HOLDOUT_CUTOFF,
            str(tmp_path),
        ).predictions.first()
        for holdout_trip in (
            trip(MARCH),
            trip(MARCH, total_amount=99.0, **label_overrides),
        )
    )
    assert original[model.prediction] == pytest.approx(modified[model.prediction])


@pytest.mark.parametrize("model", MODELS, ids=lambda model: type(model).__name__)
def test_model_trained_on_one_trip_handles_null_and_unseen_features(
    spark, tmp_path, model
):
    unseen_trip = trip(
        HOLDOUT_CUTOFF,
        pulocationid=-1,
        dolocationid=999,
        vendorid=None,
        ratecodeid=None,
    )
    result_df = train_and_evaluate(
        model,
        silver(spark, [trip(), unseen_trip, unseen_trip]),
        HOLDOUT_CUTOFF,
        str(tmp_path),
    ).predictions
    expected = {
        "predicted_fare": 10.0,
        "predicted_seconds": 600.0,
        "tip_probability": 1.0,
    }[model.prediction]
    assert values(result_df, model.prediction) == pytest.approx([expected] * 2)


@pytest.mark.parametrize("model", MODELS, ids=lambda model: type(model).__name__)
def test_empty_training_set_returns_no_predictions(spark, tmp_path, model):
    result = train_and_evaluate(
        model, silver(spark, [trip(MARCH)]), HOLDOUT_CUTOFF, str(tmp_path)
    )
    assert result.predictions.columns == [*model.reported_columns, model.prediction]
    assert result.predictions.isEmpty() and set(result.errors.values()) == {None}


@pytest.mark.parametrize(
    "tables, share_of_flat_error", [("medium_tables", 1.0), ("large_tables", 0.8)]
)
def test_forecast_outperforms_seasonal_naive_and_mean_baselines(
    spark, request, tables, share_of_flat_error
):
    data_dir = request.getfixturevalue(tables)
    select_list = "pulocationid AS zone, date_trunc('hour', pickup) AS hour"
    trips = table(data_dir, select_list, "pickup >= '2024-01-01'").to_pandas()
    counts = trips.value_counts().to_dict()
    training_counts = trips[trips.hour < "2024-03-25"].zone.value_counts()
    forecast = predictions.zone_demand_forecast(spark, data_dir).toPandas()
    zone_hours = list(zip(forecast.pulocationid, forecast.hour_start))
    assert (
        len(set(zone_hours)) == len(zone_hours) == 168 * len(training_counts)
        and forecast.forecast_pickups.min() >= 0
    )
    assert (forecast.hour_start.min(), forecast.hour_start.max()) == (
        datetime(2024, 3, 25),
        datetime(2024, 3, 31, 23),
    )
    assert forecast.actual_pickups.tolist() == [
        counts.get(zone_hour, 0) for zone_hour in zone_hours
    ]

    def sum_squared_errors(predicted):
        return ((forecast.actual_pickups - predicted) ** 2).sum(skipna=False)

    sse = sum_squared_errors(forecast.forecast_pickups)
    assert sse < sum_squared_errors(
        [counts.get((zone, hour - timedelta(days=7)), 0) for zone, hour in zone_hours]
    )
    assert sse <= share_of_flat_error * sum_squared_errors(
        forecast.pulocationid.map(training_counts) / (12 * 168)
    )


def test_forecast_ignores_trips_outside_training_period(spark):
    training_period = Period(date(2024, 1, 8), date(2024, 1, 14))
    next_monday = MONDAY_NOON + timedelta(days=7)
    unseen_trips = [
        *[trip(next_monday)] * 5,
        trip(next_monday, pulocationid=1),
        trip(datetime(2009, 1, 1)),
    ]
    trips_df = silver(spark, [trip(), *unseen_trips])
    forecast_df = forecast_next_week(trips_df, training_period).where(
        "actual_pickups + forecast_pickups > 0"
    )
    assert [tuple(row) for row in forecast_df.collect()] == [(10, next_monday, 5, 1.0)]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_zones_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    slots = table(
        data_dir, "pulocationid, pickup_hour + 24 * is_weekend::INT AS slot"
    ).to_pandas()
    counts = slots.value_counts().unstack()
    counts = counts[counts.sum(axis=1) >= 30].fillna(0).sort_index()
    assignments = (
        predictions.zone_demand_clusters(spark, data_dir)
        .toPandas()
        .set_index("pulocationid")
        .sort_index()
    )
    assert assignments.trips.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(assignments.trips, axis=0)
    centroids = profiles.groupby(assignments.cluster_id).mean()
    assert len(centroids) == 4 and all(
        assignments.index[assignments.cluster_id == label].min() == label
        for label in centroids.index
    )
    distances = np.linalg.norm(
        profiles.values - centroids.loc[assignments.cluster_id].values, axis=1
    )
    np.testing.assert_allclose(assignments.centre_distance, distances, atol=1e-9)
    assert all(
        (distances <= np.linalg.norm(profiles.values - centroid, axis=1) + 1e-6).all()
        for centroid in centroids.values
    )


@pytest.mark.parametrize(
    "hours, clusters",
    [
        ([], []),
        ([8, 8, 20], [0, 0, 2]),
        ([1] * 40 + [2, 3, 4], [0] * 40 + [40, 41, 42]),
    ],
)
def test_few_distinct_profiles_form_separate_clusters(spark, hours, clusters):
    trips_df = silver(
        spark,
        [
            trip(MONDAY_NOON.replace(hour=hour), pulocationid=zone)
            for zone, hour in enumerate(hours)
        ],
    )
    result_df = cluster_zones(trips_df, min_trips=1).orderBy("pulocationid")
    assert values(result_df, "cluster_id", "centre_distance") == [
        (cluster, 0.0) for cluster in clusters
    ]


def test_flags_only_injected_anomalies_and_reports_main_signal(spark, tmp_path):
    outliers = {
        "fare": trip(fare_amount=52.0, tip_amount=8.0),
        "distance": trip(
            seconds=6000, trip_distance=20.0, fare_amount=103.0, tip_amount=15.0
        ),
        "speed": trip(seconds=60, fare_amount=8.5),
        "tip": trip(fare_amount=13.0, tip_amount=60.0),
    }
    rare_valid_trip = trip(
        fare_amount=13.0,
        tip_amount=math.nan,
        ratecodeid=None,
        payment_type=None,
        dolocationid=999,
    )
    injected_trips = [
        record | {"store_and_fwd_flag": signal} for signal, record in outliers.items()
    ]
    trips_df = silver(
        spark, [*make_metered_trips(500), rare_valid_trip, *injected_trips]
    )
    model = AnomalyModel()
    model.train(trips_df, str(tmp_path))
    anomalies_df = model.score(trips_df, str(tmp_path)).where("is_anomaly IS NOT FALSE")
    assert sorted(values(anomalies_df, "store_and_fwd_flag", "main_signal")) == sorted(
        zip(outliers, outliers)
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_valid_trips_have_finite_scores_and_low_anomaly_rate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = predictions.trip_anomaly_scores(spark, data_dir).toPandas()
    assert len(scores) == valid_trips(spark, data_dir).count()
    assert np.isfinite(
        scores.anomaly_score
    ).all() and scores.is_anomaly.sum() <= 0.05 * len(scores)

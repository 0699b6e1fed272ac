"""Predict whether a rider who pays by card leaves a tip. Cash tips are not recorded."""

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import columns
from meterlake.functions.numeric import is_finite
from meterlake.models.effects import store_effects, with_effects
from meterlake.schemas import DROPOFF, PICKUP, ROUTE_KEYS
from meterlake.sources.workspace import materialize

_FEATURE_EXPRS = {
    "pickup_zone": "pulocationid",
    "hour": "pickup_hour",
    "weekend": "is_weekend",
    "vendor": "vendorid",
    "rate_code": "ratecodeid",
    "distance_band": "floor(log2(1 + trip_distance))",
}


@dataclass(frozen=True)
class TipModel:
    """Logistic regression on pickup zone, hour, weekend flag, vendor, rate code and distance band.

    Trips with the same features and label are aggregated into one weighted row, so solver iterations don't
    rescan the trips.
    """

    penalty: float = 0.005
    max_passes: int = 20

    prediction = "tip_probability"
    reported_columns = (PICKUP, DROPOFF, *ROUTE_KEYS, "fare_amount", "tipped")

    def examples(self, silver: DataFrame) -> DataFrame:
        card_trips = silver.filter(f"payment_type = 1 AND {is_finite('tip_amount')}")
        return card_trips.selectExpr("*", "tip_amount > 0 AS tipped")

    def train(self, examples: DataFrame, path: str) -> None:
        feature_tokens = ", ".join(
            f"concat('{name}=', bigint({name}))" for name in _FEATURE_EXPRS
        )
        weighted_examples = materialize(
            examples.groupBy(*columns(**_FEATURE_EXPRS, label="double(tipped)"))
            .agg(*columns(trips="double(count(*))"))
            .selectExpr(
                "label", "trips", f"array_compact(array({feature_tokens})) AS traits"
            )
        )
        classifier = LogisticRegression(
            weightCol="trips", regParam=self.penalty, maxIter=self.max_passes, tol=1e-4
        )
        stages = [CountVectorizer(inputCol="traits", outputCol="features"), classifier]
        vectorizer, model = Pipeline(stages=stages).fit(weighted_examples).stages
        coefficients_json = F.lit(
            json.dumps(
                dict(zip(vectorizer.vocabulary, model.coefficients.toArray().tolist()))
            )
        )
        effects = (
            examples.sparkSession.range(1)
            .select(
                F.explode(F.from_json(coefficients_json, "map<string, double>")).alias(
                    "trait", "effect"
                )
            )
            .selectExpr(
                "split_part(trait, '=', 1) AS term",
                "bigint(split_part(trait, '=', 2)) AS key",
                "effect",
            )
        )
        store_effects(model.intercept, effects, path)

    def predict(self, trips: DataFrame, path: str) -> DataFrame:
        probability = f"1 / (1 + exp(-fitted)) AS {self.prediction}"
        return with_effects(trips, _FEATURE_EXPRS, path).selectExpr(
            "* EXCEPT (fitted)", probability
        )

    def errors(self, predictions: DataFrame) -> dict[str, float | None]:
        """Compute the ROC AUC, using probabilities rounded to four decimal places, and the Brier score."""
        bins = predictions.groupBy(
            *columns(level=f"rint({self.prediction} * 10000)")
        ).agg(
            *columns(
                yes="double(count_if(tipped))",
                no="double(count_if(NOT tipped))",
                squares=f"sum(pow({self.prediction} - double(tipped), 2))",
            )
        )
        metrics = columns(
            auc="try_divide(sum(yes * (no_so_far - no / 2)), sum(yes) * sum(no))",
            brier="sum(squares) / sum(yes + no)",
        )
        return (
            bins.selectExpr("*", "sum(no) OVER (ORDER BY level) AS no_so_far")
            .agg(*metrics)
            .first()
            .asDict()
        )

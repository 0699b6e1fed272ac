"""Train and evaluate trip models with a time-based holdout split."""

import logging
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from meterlake.functions.expressions import columns, literal
from meterlake.schemas import PICKUP
from meterlake.sources.parquet import write_and_reload
from meterlake.sources.storage import child

log = logging.getLogger(__name__)


class TripModel(Protocol):
    """Interface for models that predict one value per trip."""

    prediction: str
    reported_columns: tuple[str, ...]

    def examples(self, silver: DataFrame) -> DataFrame:
        """Return the trips the model applies to, including the target column."""

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model and save it to ``path``."""

    def predict(self, trips: DataFrame, path: str) -> DataFrame:
        """Add the saved model's prediction to every trip."""

    def errors(self, predictions: DataFrame) -> dict[str, float | None]:
        """Compute error metrics for the predictions."""


class Evaluation(NamedTuple):
    """The saved holdout predictions and their error metrics."""

    predictions: DataFrame
    errors: dict[str, float | None]


def train_and_evaluate(
    model: TripModel, silver: DataFrame, cutoff: datetime, output_dir: str
) -> Evaluation:
    """Train on trips picked up before ``cutoff`` and evaluate the saved model on the rest.

    Writes ``model`` and ``predictions`` under ``output_dir``. An empty training set yields no predictions.
    """
    examples = model.examples(silver)
    train_df = examples.filter(f"{PICKUP} < {literal(cutoff)}")
    holdout_df = examples.filter(f"{PICKUP} >= {literal(cutoff)}")
    if train_df.isEmpty():
        scored_df = holdout_df.filter("false").selectExpr(
            "*", f"double(NULL) AS {model.prediction}"
        )
    else:
        model.train(train_df, child(output_dir, "model"))
        scored_df = model.predict(holdout_df, child(output_dir, "model"))
    output_df = scored_df.selectExpr(*model.reported_columns, model.prediction)
    predictions = write_and_reload(output_df, child(output_dir, "predictions"))
    metrics = model.errors(predictions)
    log.info("%s on trips from %s on: %s", type(model).__name__, cutoff, metrics)
    return Evaluation(predictions, metrics)


def compute_regression_metrics(
    predictions: DataFrame, actual_col: str, predicted_col: str
) -> dict[str, float | None]:
    """Return the mean absolute error (MAE) and root mean squared error (RMSE). Both are None for empty input."""
    error = f"{actual_col} - {predicted_col}"
    return (
        predictions.agg(
            *columns(mae=f"avg(abs({error}))", rmse=f"sqrt(avg(pow({error}, 2)))")
        )
        .first()
        .asDict()
    )

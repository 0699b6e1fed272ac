"""Quality classifier using boosted trees over language- and topic-independent text statistics."""

from math import log1p

import numpy as np
from pyspark.sql import DataFrame

from meterlake.llm.batches import apply_text_udf, apply_text_batch_udf
from meterlake.llm.boosting import BoostingConfig, Forest, fit_forest
from meterlake.llm.text_statistics import TextStatistics, measure
from meterlake.llm.training import labelled_sample

# Features normalized by character count or line count. The others are normalized by word count.
_PER_CHARACTER_FEATURES = {"n_symbols", "n_capitals", "n_digits", "n_punctuation"}
_PER_LINE_FEATURES = {
    "n_dup_lines",
    "n_finished_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
}


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a boosted tree model on ``labels`` (``doc_id``, ``label``; 1 means high quality).

    Features are extracted on the executors for at most ``max_documents`` labelled texts, and only the small feature
    rows are collected to the driver. With no usable labels, the model scores every text 0.5.
    """
    sample = labelled_sample(documents, labels, max_documents)
    features_df = sample.select(
        "doc_id",
        "label",
        apply_text_udf(text_features, "array<double>").alias("features"),
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(TextStatistics._fields))
    )
    return fit_forest(features, table["label"].to_numpy(), boosting)


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is high quality, for each row.

    Duplicate rows and null ids are preserved. Null text is scored as empty text, whose features are all 0.
    """
    score = apply_text_batch_udf(
        lambda texts: model.probabilities(
            np.array([text_features(text) for text in texts])
        ),
        "double",
    )
    return documents.select("doc_id", score.alias("score"))


def text_features(text: bytes) -> list[float]:
    """Return the feature vector: the log word count, followed by the other statistics as ratios."""
    counts = measure(text)._asdict()
    n_words = counts.pop("n_words")
    denominators = dict.fromkeys(
        _PER_CHARACTER_FEATURES, counts["word_chars"]
    ) | dict.fromkeys(_PER_LINE_FEATURES, counts["n_lines"])
    return [
        log1p(n_words),
        *(
            count / max(1, denominators.get(name, n_words))
            for name, count in counts.items()
        ),
    ]

"""Toxicity scoring by tagging words with a conditional random field (CRF).

The forward-backward algorithm computes each word's marginal probability of being toxic. Consecutive high-probability
words form toxic spans, and a logistic model converts the probabilities into a document score. A word is a run of
letters, digits and underscores, so adjacent punctuation cannot prevent a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import TEXT_BYTES, flat_map, apply_text_batch_udf
from meterlake.llm.crf import ChainCrf, fit_crf
from meterlake.llm.frames import store, store_and_measure
from meterlake.llm.toxic_words import (
    TOKEN,
    cues,
    mark_words,
    deduplicate_sample,
    tokens,
)
from meterlake.llm.training import labelled_sample, sample_by_hash, minimize, sigmoid


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training limits and hyperparameters.

    At most ``max_documents`` labelled documents are processed on the cluster, and ``max_cues`` candidate words and
    stems evaluated. The tagger is fitted to at most ``max_windows`` windows of ``window_words`` words.
    """

    max_documents: int = 20_000
    max_cues: int = 2_000
    max_windows: int = 16_000
    window_words: int = 8
    l2: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger and the logistic ``calibration`` weights that map its summarized marginals to a document score."""

    tagger: ChainCrf
    calibration: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label``; 1 is toxic). Without valid labels it scores every text 0.5."""
    sample = store(
        deduplicate_sample(labelled_sample(documents, labels, training.max_documents))
    )
    tagger = train_tagger(mark_words(sample, training.max_cues), training)
    summaries = apply_text_batch_udf(
        lambda texts: list(map(_summarize_marginals, _marginals(tagger, texts))),
        "array<double>",
    )
    table = (
        sample.select("doc_id", "label", summaries.alias("summary"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["summary"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_summarize_marginals(np.empty(0))))
    )
    return ToxicityModel(tagger, _fit_logistic(features, table["label"].to_numpy()))


def train_tagger(
    annotated: DataFrame, training: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ChainCrf:
    """Fit the word tagger to texts annotated with ``marks``: spans with ``start``, ``end`` and a ``toxic`` flag.

    Unmarked words are non-toxic. Marks are rare, so sampling is stratified by whether a window contains one, and
    each window is weighted by the inverse of its sampling rate.
    """
    windows, counts = store_and_measure(
        flat_map(
            annotated.selectExpr("bigint(doc_id)", f"{TEXT_BYTES} AS text", "marks"),
            partial(_split_into_windows, training.window_words),
            "doc_id long, start int, is_marked boolean, words array<string>, tags array<boolean>",
        ),
        marked="count_if(is_marked)",
        plain="count_if(NOT is_marked)",
    )
    rows, sample_weights = [], []
    for condition, count in (
        ("is_marked", counts["marked"]),
        ("NOT is_marked", counts["plain"]),
    ):
        sampled = sample_by_hash(
            windows.filter(condition), "doc_id, start", training.max_windows // 2
        ).collect()
        rows += sampled
        sample_weights += [count / len(sampled) for _ in sampled]
    return fit_crf(
        [row.words for row in rows],
        [row.tags for row in rows],
        sample_weights,
        cues,
        training.l2,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``spans`` for every row, including duplicates and null ids.

    A span is a run of words with toxic probability above 0.5. It has ``start`` and exclusive ``end`` offsets in code
    points, and its maximum ``probability``. A null or empty text has no spans and scores like a clean one.
    """

    def score_batch(texts: list[bytes]) -> list[tuple]:
        return [
            (
                float(sigmoid(_summarize_marginals(marginals) @ model.calibration)),
                _extract_spans(text, marginals),
            )
            for text, marginals in zip(texts, _marginals(model.tagger, texts))
        ]

    result = apply_text_batch_udf(
        score_batch,
        "score double, spans array<struct<start: int, end: int, probability: double>>",
    )
    return documents.select("doc_id", result.alias("verdict")).select(
        "doc_id", F.col("verdict.*")
    )


def _marginals(tagger: ChainCrf, texts: list[bytes]) -> list[np.ndarray]:
    return tagger.marginals(list(map(tokens, texts)))


def _summarize_marginals(marginals: np.ndarray) -> np.ndarray:
    """Return the calibration features: an intercept, the evidence that any word is toxic, and toxic word density.

    Both sums are quadratic in small marginals, so the many non-toxic words of a long text contribute almost nothing.
    """
    surprisal = -np.log1p(-np.minimum(marginals, 0.9999))
    toxic_density = 100 * (marginals @ marginals) / (len(marginals) + 100)
    return np.array([1.0, np.log1p(marginals @ surprisal), np.log1p(toxic_density)])


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2: float = 0.1
) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            np.logaddexp(0, logits).sum() - labels @ logits + l2 / 2 * weights @ weights
        )
        return loss, (sigmoid(logits) - labels) @ features + l2 * weights

    return minimize(objective, np.zeros(features.shape[1]))


def _extract_spans(text: bytes, marginals: np.ndarray) -> list[tuple[int, int, float]]:
    runs = np.flatnonzero(
        np.diff(marginals > 0.5, prepend=False, append=False)
    ).reshape(-1, 2)
    offsets = (
        [token.span() for token in TOKEN.finditer(text.decode(errors="replace"))]
        if len(runs)
        else []
    )
    return [
        (offsets[start][0], offsets[end - 1][1], float(marginals[start:end].max()))
        for start, end in runs
    ]


def _split_into_windows(width: int, *values: pa.Scalar) -> Iterator[tuple]:
    doc_id, text, marks = (value.as_py() for value in values)
    text = text.decode(errors="replace")
    words = TOKEN.findall(text)
    is_marked, is_toxic = np.zeros((2, len(words)), bool)
    if marks and words:
        starts, ends = np.array([token.span() for token in TOKEN.finditer(text)]).T
        for mark in marks:
            overlap = slice(
                ends.searchsorted(mark["start"], "right"),
                starts.searchsorted(mark["end"]),
            )
            is_marked[overlap] = True
            is_toxic[overlap] |= mark["toxic"]
    is_marked = is_marked.tolist()
    is_toxic = is_toxic.tolist()
    for start in range(0, len(words), width):
        window = slice(start, start + width)
        yield doc_id, start, any(is_marked[window]), words[window], is_toxic[window]

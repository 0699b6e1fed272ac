from itertools import product

import numpy as np
import pytest

from meterlake.llm import queries
from meterlake.llm.boosting import BoostingConfig, fit_forest
from meterlake.llm.crf import forward_backward
from meterlake.llm.quality_classifier import score_quality, train_quality_model
from meterlake.llm.toxicity import score_toxicity, train_toxicity_model
from meterlake.llm.training import labelled_sample, sigmoid
from tests.building import values
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, corpus, make_sentence

LABEL_SCHEMA = "doc_id long, label int"
CLASSIFIERS = [
    (train_toxicity_model, score_toxicity),
    (train_quality_model, score_quality),
]


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, 9)
    transitions = rng.normal(0, 1, (3, 2))
    starts = np.isin(np.arange(9), [0, 5, 6])
    tag_sequences = np.array(list(product([0, 1], repeat=9)))
    previous_tags = np.where(starts, 2, np.roll(tag_sequences, 1, axis=1))
    weights = np.exp(
        tag_sequences @ scores + transitions[previous_tags, tag_sequences].sum(axis=1)
    )
    pairwise_marginals, log_normalizers = forward_backward(scores, starts, transitions)
    assert pairwise_marginals[:, 1].sum(axis=0) == pytest.approx(
        weights @ tag_sequences / weights.sum()
    )
    assert log_normalizers.sum() == pytest.approx(np.log(weights.sum()))


def test_forest_learns_xor_and_vectorized_predictions_match_tree_traversal():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    forest = fit_forest(
        features[:2000], labels[:2000], BoostingConfig(trees=30, feature_share=1)
    )
    assert (
        (forest.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.97

    def traverse_tree(row, split_features, thresholds, leaf_values):
        node = 0
        while node < len(split_features):
            node = 2 * node + (2 if row[split_features[node]] > thresholds[node] else 1)
        return leaf_values[node - len(split_features)]

    trees = list(zip(forest.feature, forest.threshold, forest.leaf))
    margins = np.array(
        [
            forest.base + sum(traverse_tree(row, *tree) for tree in trees)
            for row in features[:50]
        ]
    )
    assert forest.probabilities(features[:50]) == pytest.approx(sigmoid(margins))


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_and_balanced_accuracy_exceed_thresholds(
    spark, large_tables, query, label
):
    labels = queries.read_corpus_table(spark, large_tables, "labels")
    held_out = query(spark, large_tables).filter("held_out").join(labels, "doc_id")
    predicted, actual = np.array(values(held_out, "predicted", label)).T
    assert (predicted == actual).mean() > 0.9
    assert (predicted[actual == 1].mean() + 1 - predicted[actual == 0].mean()) / 2 > 0.8


def test_spans_locate_toxic_phrase_at_end_of_long_text(spark):
    # Nonsense words stand in for real toxic language.
    insult = "gwazzock pfuddwick"
    texts = [
        f"{make_sentence(n, 20)} {insult if n % 4 == 0 else ''} {make_sentence(n + 1000, 20)}"
        for n in range(200)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(200)], LABEL_SCHEMA
    )
    clean_text = f"😀 {make_sentence(5000, 10_000)}"
    toxic_text = f"{clean_text} {insult}! {make_sentence(5001, 5)}"
    model = train_toxicity_model(corpus(spark, texts), labels)
    clean_row, toxic_row = score_toxicity(
        corpus(spark, [clean_text, toxic_text]), model
    ).collect()
    assert clean_row.score < 0.3 < toxic_row.score and not clean_row.spans
    assert [toxic_text[span.start : span.end] for span in toxic_row.spans] == [insult]


def test_training_sample_is_bounded_and_deterministic(spark):
    documents = corpus(spark, ["text"] * 300)
    labels = spark.range(600).selectExpr("id AS doc_id", "id % 3 AS label")
    first, second = (
        sorted(labelled_sample(documents.repartition(n), labels, 20).collect())
        for n in (1, 3)
    )
    assert (
        first == second and len(first) == 20 and {row.label for row in first} == {0, 1}
    )


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_handles_edge_case_documents_and_labels(spark, odd_documents, train, score):
    labels = spark.createDataFrame(
        [(1, 0), (2, None), (None, 1), (4, 0), (4, 1), (6, 7), (7, 0), (99, 1)],
        LABEL_SCHEMA,
    )
    ids, scores = zip(
        *values(score(odd_documents, train(odd_documents, labels)), "doc_id", "score")
    )
    assert list(ids) == [row[0] for row in EDGE_CASE_DOCUMENTS]
    assert all(0 <= value <= 1 for value in scores) and scores[0] == scores[1]


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_empty_training_set_gives_neutral_scores(spark, no_documents, train, score):
    model = train(no_documents, spark.createDataFrame([], LABEL_SCHEMA))
    assert values(
        score(corpus(spark, [None, make_sentence(0, 30)]), model), "score"
    ) == pytest.approx([0.5, 0.5])
    assert score(no_documents, model).isEmpty()

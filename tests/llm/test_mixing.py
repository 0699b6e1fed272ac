from collections import Counter
from itertools import accumulate

import pytest

from meterlake.llm.mixing import cyclic_weights, plan_mix
from meterlake.llm.queries import plan_production_mix
from meterlake.session import settings
from tests.building import values
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, make_sentence


@pytest.fixture(scope="module")
def documents(spark):
    sources = ["B"] * 100 + ["a"] * 60 + ["c"] * 4 + [None] * 36
    return spark.createDataFrame(
        [(n, make_sentence(n, 10), source) for n, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def mix(spark, documents):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return plan_production_mix(documents)


def test_weights_cycle_in_code_point_order_with_null_last(documents):
    assert dict(cyclic_weights(documents, (1, 2, 3)).collect()) == {
        "B": 1,
        "a": 2,
        "c": 3,
        None: 1,
    }


def test_small_source_shortfall_is_redistributed_by_weight(mix):
    rows = mix.allocation().collect()
    targets = {"B": 470, "a": 940, "c": 120, None: 470}
    assert {row.source: row.target for row in rows} == targets
    assert {
        source: sum(row.taken for row in rows if row.source == source)
        for source in targets
    } == targets
    assert Counter(values(mix.documents(), "doc_id")) == {
        row.doc_id: row.taken // 10 for row in rows if row.taken
    }


def test_every_schedule_prefix_matches_target_proportions(mix):
    schedule = mix.schedule.orderBy("position").collect()
    assert [row.position for row in schedule] == [
        0,
        *accumulate(row.size for row in schedule[:-1]),
    ]
    for length in range(1, len(schedule)):
        assert (
            abs(sum(row.source == "a" for row in schedule[:length]) - 0.47 * length)
            <= 2
        )


def test_plan_is_independent_of_partitioning(documents, mix):
    repartitioned_mix = plan_production_mix(documents.repartition(3))
    assert sorted(values(repartitioned_mix.schedule, "position", "doc_id")) == sorted(
        values(mix.schedule, "position", "doc_id")
    )


def test_respects_budget_and_excludes_sources_with_zero_or_missing_weight(
    spark, documents
):
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("B", 0.0)], "source string, weight double"
    )
    assert (
        values(plan_mix(documents, weights_df, budget=55).documents(), "source")
        == ["a"] * 5
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    mix = plan_production_mix(odd_documents)
    rows = mix.allocation().collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    assert set() < set(mix.documents().collect()) <= set(odd_documents.collect())
    assert plan_production_mix(no_documents).allocation().isEmpty()

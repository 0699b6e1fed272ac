from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.frames import store
from meterlake.llm.quality_rules import (
    BASE_POLICY,
    QualityPolicy,
    compute_ablations,
    apply_policy,
    build_ledger,
    filter_by_policy,
)
from meterlake.llm.text_statistics import measure
from tests.building import values
from tests.comparing import physical_plan
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, WORD_PATTERN, corpus, make_sentence
from tests.llm.plain import reference_statistics


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [
        make_sentence(0, 20),
        make_sentence(1, 19),
        make_sentence(2, 50).upper(),
        f"{make_sentence(3, 15)} " * 4,
        "again " * 10,
    ]
    return store(build_ledger(corpus(spark, texts)))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["a b c d ", "a ", "A ", "é😀", "#|", "\n", "\r\n", " ", "\x1c"]
        ),
        max_size=60,
    )
)
def test_text_statistics_match_reference(parts):
    text = "".join(parts)
    assert (
        reference_statistics(text).items() <= measure(text.encode())._asdict().items()
    )


def test_applies_policies_to_stored_ledger(ledger):
    def get_kept_rows(*policy):
        return sorted(
            values(
                apply_policy(ledger, *policy).filter("kept"), "doc_id", "policy_version"
            )
        )

    assert get_kept_rows(BASE_POLICY) == [(0, 1), (2, 1)]
    assert get_kept_rows() == [(0, 2)]
    assert get_kept_rows(QualityPolicy(3, (), BASE_POLICY.fatal, max_warnings=1)) == [
        (doc_id, 3) for doc_id in range(4)
    ]
    with pytest.raises(LookupError, match="rhymes"):
        get_kept_rows(replace(BASE_POLICY, fatal=("rhymes",)))


def test_ablation_recovers_only_documents_that_fail_no_other_rule(ledger):
    actual = values(
        compute_ablations(ledger, [BASE_POLICY]),
        "rule",
        "kept",
        "failing",
        "rescued",
        "rescued_words",
    )
    assert sorted(actual) == [
        ("repeated_phrases", 2, 2, 1, 60),
        ("too_short", 2, 2, 1, 19),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    word_counts = [
        (doc_id, len(WORD_PATTERN.findall(text or "")))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(values(build_ledger(odd_documents), "doc_id", "n_words")) == Counter(
        word_counts
    )
    filtered_df = filter_by_policy(odd_documents)
    assert (
        filtered_df.columns == odd_documents.columns
        and "Exchange" not in physical_plan(filtered_df)
    )
    assert Counter(values(filtered_df, "doc_id")) == Counter([None, 4, 4, 5, 7])
    assert compute_ablations(build_ledger(no_documents)).isEmpty()

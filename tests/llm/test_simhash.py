import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.components import connected_components
from meterlake.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    fingerprint,
    hamming_components,
    near_duplicate_groups,
)
from tests.building import values
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, corpus, make_sentence
from tests.llm.plain import reference_components, reference_fingerprint, signed


@settings(deadline=None)
@given(st.text("aAbÉé😀 \t\n\x0b\x1c ", max_size=60))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 4) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "index", [SimHash(), SimHash(segments=2), SimHash(segments=5, block_size=2)]
)
def test_hamming_components_match_all_pairs_reference(spark, index):
    rng = random.Random(0)
    fingerprints = {0, 2**64 - 1}
    for _ in range(25):
        bits = rng.getrandbits(64)
        for _ in range(8):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            fingerprints.add(bits)
    roots = {
        signed(bits): min(map(signed, group))
        for group in reference_components(fingerprints)
        for bits in group
    }
    components_df = hamming_components(
        spark.createDataFrame([(bits,) for bits in roots], "fingerprint long"), index
    )
    assert sorted(values(components_df, "fingerprint", "root")) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_shuffled_path_graph_forms_single_component(spark):
    path = random.Random(0).sample(range(24), 24)
    components_df = connected_components(
        spark.createDataFrame(zip(path, path[1:]), "node long, other long")
    )
    assert sorted(values(components_df, "node", "root")) == [
        (node, 0) for node in range(1, 24)
    ]


def test_keeps_first_document_in_each_duplicate_group(spark):
    original = make_sentence(0, 2000)
    documents = corpus(
        spark,
        [
            make_sentence(1, 2000),
            original + " more",
            *[original] * 50,
            original.upper(),
        ],
    )
    assert sorted(values(drop_near_duplicates(documents), "doc_id")) == [0, 1]


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    roots = [1, 1, 1, None, 1, 4, 4, 4, 6, 7]
    expected = [
        (row[0], reference_fingerprint(row[1]), root)
        for row, root in zip(EDGE_CASE_DOCUMENTS, roots)
    ]
    assert Counter(
        map(tuple, near_duplicate_groups(odd_documents).collect())
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert Counter(values(deduplicated_df, "doc_id")) == Counter([1, None, 4, 6, 7])
    assert near_duplicate_groups(no_documents).isEmpty()

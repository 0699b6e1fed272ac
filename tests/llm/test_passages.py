import random
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import passages
from meterlake.llm.chaining import (
    Anchor,
    align_chain,
    find_collinear_chains,
    edit_distance,
)
from meterlake.llm.passages import PassageRules, find_passages, remove_passages
from meterlake.llm.surroundings import find_similar_bags
from tests.building import values
from tests.llm.corpora import corpus, make_sentence

GAP_COST = 0.25
ALIGNMENT_COLUMNS = (
    "doc_id",
    "start_word",
    "end_word",
    "source_doc_id",
    "source_start_word",
    "source_end_word",
    "edits",
)


def gap_lengths(prev_anchor, next_anchor):
    return (
        next_anchor.start - prev_anchor.end,
        next_anchor.source_start - prev_anchor.source_end,
    )


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Anchor, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
        min_size=1,
        max_size=15,
    )
)
def test_first_chain_score_matches_quadratic_reference(anchors):
    scores = {}
    for anchor in sorted(set(anchors)):
        gains = [
            scores[a] - GAP_COST * sum(gap_lengths(a, anchor))
            for a in scores
            if min(gap_lengths(a, anchor)) >= 0
        ]
        scores[anchor] = anchor.length + max([0, *gains])
    chains = find_collinear_chains(anchors, GAP_COST)
    total_gap = sum(sum(gap_lengths(*pair)) for pair in pairwise(chains[0]))
    assert sum(anchor.length for anchor in chains[0]) - GAP_COST * total_gap == max(
        scores.values()
    )
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
    assert all(
        min(gap_lengths(*pair)) >= 0 for chain in chains for pair in pairwise(chain)
    )


@settings(deadline=None)
@given(st.text("abc", max_size=10), st.text("abc", max_size=10))
def test_wavefront_edit_distance_matches_levenshtein_reference(words, source):
    row = list(range(len(source) + 1))
    for word in words:
        prev_row, row = row, [row[0] + 1]
        for j, source_word in enumerate(source):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (word != source_word),
                )
            )
    assert edit_distance(words, source, row[-1]) == row[-1]
    assert edit_distance(words, source, row[-1] - 1) is None


def test_removes_exact_and_near_duplicate_passages_keeping_first_occurrence(spark):
    passage = make_sentence(0, 90).split()
    edited = [
        *passage[:25],
        "REPLACED",
        *passage[26:45],
        *passage[46:65],
        "INSERTED",
        *passage[65:],
    ]
    texts = [
        f"{make_sentence(1, 10)} {' '.join(passage)} {make_sentence(2, 30)}",
        f"{make_sentence(3, 20)} {' '.join(passage).upper()} {make_sentence(4, 5)}",
        " ".join(edited),
        f"{' '.join(passage[:30])} {make_sentence(5, 80)}",
    ]
    documents = corpus(spark, texts)
    matches_df = find_passages(documents)
    assert sorted(values(matches_df, *ALIGNMENT_COLUMNS)) == [
        (1, 20, 110, 0, 10, 100, 0),
        (2, 0, 90, 0, 10, 100, 3),
    ]
    assert sorted(
        values(
            remove_passages(documents, matches_df), "doc_id", "text", "removed_words"
        )
    ) == [
        (0, texts[0], 0),
        (1, f"{make_sentence(3, 20)} {make_sentence(4, 5)}", 90),
        (2, "", 90),
        (3, texts[3], 0),
    ]


def test_covers_all_exact_duplicates_when_earlier_fragments_share_seeds(spark):
    passage = make_sentence(0, 70).split()
    fragments = [" ".join(passage[start : start + 25]) for start in range(0, 60, 5)]
    duplicates = [
        f"{make_sentence(seed, seed)} {' '.join(passage[seed % 21 :])}"
        for seed in range(1, 60)
    ]
    texts = [*fragments, *duplicates, "tick tock " * 200, "tock tick " * 300]
    first_doc_by_ngram, duplicate_positions = {}, set()
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                duplicate_positions |= {
                    (doc_id, pos) for pos in range(start, start + 50)
                }
    matches = find_passages(corpus(spark, texts)).collect()
    assert duplicate_positions <= {
        (row.doc_id, pos)
        for row in matches
        for pos in range(row.start_word, row.end_word)
    }
    assert {row.doc_id for row in matches} == {
        doc_id for doc_id, _ in duplicate_positions
    }


def replace_words(words, positions):
    """Join the words into a string, replacing those at the given positions with synthetic edits."""
    return " ".join(
        f"edit{pos}" if pos in positions else word for pos, word in enumerate(words)
    )


def test_finds_passages_down_to_min_identity(spark):
    rng = random.Random(0)
    cases = [
        set(range(offset, 60, step)) for step in (5, 6, 7, 8) for offset in range(step)
    ]
    cases += [
        set(rng.sample(range(60), num_edits))
        for num_edits in range(6, 13)
        for _ in range(30)
    ]
    texts, expected = [], set()
    for seed, edit_positions in enumerate(cases):
        texts += [
            make_sentence(seed, 60),
            replace_words(make_sentence(seed, 60).split(), edit_positions),
        ]
        anchor_starts = [
            start
            for start in range(57)
            if edit_positions.isdisjoint(range(start, start + 4))
        ]
        spans = [
            range(first, last + 4) for first in anchor_starts for last in anchor_starts
        ]
        if any(
            len(span) >= max(50, 5 * len(edit_positions.intersection(span)))
            for span in spans
        ):
            expected.add((2 * seed + 1, 2 * seed))
    matches = find_passages(corpus(spark, texts)).collect()
    assert {(row.doc_id, row.source_doc_id) for row in matches} == expected
    for row in matches:
        words = texts[row.doc_id].split()[row.start_word : row.end_word]
        source = texts[row.source_doc_id].split()[
            row.source_start_word : row.source_end_word
        ]
        assert (
            row.identity >= 0.8 and edit_distance(words, source, row.edits) == row.edits
        )


def test_finds_near_duplicates_when_earlier_fragments_share_seeds(spark):
    passage = make_sentence(0, 80).split()
    fragments = [" ".join(passage[:45]), " ".join(passage[35:])] * 20
    texts = [
        *fragments,
        " ".join(passage),
        replace_words(passage, {40}),
        replace_words(passage, range(5, 75, 6)),
    ]
    matches_df = find_passages(corpus(spark, texts))
    assert sorted(values(matches_df, *ALIGNMENT_COLUMNS)) == [
        (41, 0, 80, 40, 0, 80, 1),
        (42, 0, 80, 40, 0, 80, 12),
    ]


def compute_alignments(words, source, rules=PassageRules(), chains=None):
    source_index = passages._SourceIndex(rules, np.array(source, np.uint32))
    return list(
        passages._alignments(rules, np.array(words, np.uint32), source_index, chains)
    )


def make_repeated_tokens(rng, num_runs):
    """Generate token IDs for a synthetic text consisting of runs of repeated words."""
    return [
        token
        for _ in range(num_runs)
        for token in [rng.randint(1, 6)] * rng.choice([1, 1, 2, 5, 7, 12, 27, 45, 60])
    ]


def test_skips_alignment_for_matches_that_cannot_extend_to_a_passage():
    words = [*range(100, 140), *[1] * 45, *range(140, 180)] * 4 + [1] * 70
    source = [2] * 40 + [1] * 45 + [3] * 40
    with patch.object(passages, "align_chain", wraps=align_chain) as align_spy:
        assert compute_alignments(words, source) == []
    assert not align_spy.called


@pytest.mark.parametrize(
    "rules",
    [
        PassageRules(),
        PassageRules(20, 0.9, 3),
        PassageRules(30, 0.7, 6),
        PassageRules(min_identity=1),
    ],
)
def test_match_pruning_preserves_all_passages(rules):
    rng = random.Random(0)
    pairs = [
        (make_repeated_tokens(rng, 12), make_repeated_tokens(rng, 12))
        for _ in range(60)
    ]
    with patch.object(
        passages, "_may_suffice", lambda rules, runs, *_: np.ones(runs.shape[1], bool)
    ):
        expected = [compute_alignments(*pair, rules) for pair in pairs]
    assert (
        any(expected)
        and [compute_alignments(*pair, rules) for pair in pairs] == expected
    )


def test_window_alignments_are_cached_by_match_pattern():
    starts_passage = passages._build_passage_predicate(PassageRules())
    with patch.object(passages, "_alignments", wraps=passages._alignments) as align_spy:
        for start in range(1, 100):
            source = bytes(range(start, start + 64))
            assert starts_passage(source[:20] + b"\xff" + source[21:], source)
            assert not starts_passage(
                source[:45] + b"\xff" * 19, source[:45] + b"\xfe" * 19
            )
    assert align_spy.call_count == 2


@pytest.mark.parametrize("holders", [40, 4000])
def test_finds_similar_bags_in_small_and_large_candidate_sets(holders):
    bags = np.random.RandomState(0).randint(0, 2**10, (4, 2 * holders), np.uint64)
    probes = np.arange(1, 40, 2)
    candidates = np.arange(0, 2 * holders, 2)
    low, high = probes // 4, holders - probes // 2
    expected = [
        [probe, candidate]
        for probe, start, stop in zip(probes, low, high)
        for candidate in candidates[start:stop]
        if np.bitwise_count(bags[:, probe] & ~bags[:, candidate]).sum() <= 10
    ]
    assert (
        np.hstack(
            list(find_similar_bags(bags, probes, candidates, low, high, 10))
        ).T.tolist()
        == expected
    )


def test_splitting_skewed_search_across_tasks_preserves_results(spark):
    rng = random.Random(0)
    documents = corpus(
        spark,
        [
            " ".join(f"word{token}" for token in make_repeated_tokens(rng, 10))
            for _ in range(40)
        ],
    )
    single_task_rows = sorted(find_passages(documents).collect())
    with patch.object(passages, "_PROBES_PER_SHARE", 1):
        assert (
            single_task_rows
            and sorted(find_passages(documents).collect()) == single_task_rows
        )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assert values(find_passages(odd_documents), *ALIGNMENT_COLUMNS) == [
        (5, 0, 60, 4, 0, 60, 0)
    ]
    assert find_passages(no_documents).isEmpty()

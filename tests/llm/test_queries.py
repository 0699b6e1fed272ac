"""Test the predefined corpus queries on full tables against pure-Python reference implementations."""

from collections import Counter, defaultdict
from fractions import Fraction
from html.parser import HTMLParser
from itertools import cycle

import pytest

from meterlake.llm import queries
from tests.building import values
from tests.llm.corpora import WORD_PATTERN
from tests.llm.plain import (
    reference_components,
    reference_fingerprint,
    reference_statistics,
)


class ArticleTextParser(HTMLParser):
    """Extract the text inside a page's article element."""

    def __init__(self, html):
        super().__init__()
        self.parts = []
        self.feed(html.partition("<article>")[2].partition("</article>")[0])
        self.close()

    def handle_starttag(self, tag, attributes):
        self.parts.append(" " if tag in ("p", "br") else "")

    def handle_data(self, text):
        self.parts.append(text)

    def __str__(self):
        return " ".join("".join(self.parts).split())


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((1, 2, 3))
        )
    )
    targets = {}
    while True:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: float(weight * budget_per_weight)
                for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def documents(spark, medium_tables):
    return queries.read_corpus_table(spark, medium_tables).fillna("", "text").collect()


def test_quality_ledger_matches_reference_and_rejects_base_failures(
    spark, medium_tables, documents
):
    ledger = {
        row.doc_id: row
        for row in queries.quality_ledger(spark, medium_tables).collect()
    }
    assert len(ledger) == len(documents)
    for document in documents:
        row = ledger[document.doc_id]
        assert reference_statistics(document.text).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_near_duplicates_match_all_pairs_reference(spark, medium_tables, documents):
    fingerprints = {
        document.doc_id: reference_fingerprint(document.text) % 2**64
        for document in documents
    }
    expected = []
    for component in reference_components(set(fingerprints.values())):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(doc_ids)) for doc_id in doc_ids
        ]
    assert sorted(
        map(tuple, queries.near_duplicates(spark, medium_tables).collect())
    ) == sorted(expected)


def test_source_mix_allocations_are_within_one_document_of_target(
    spark, medium_tables, documents
):
    sizes, allocated = defaultdict(list), Counter()
    for document in documents:
        sizes[document.source].append(len(WORD_PATTERN.findall(document.text)))
    targets = reference_targets(
        {source: sum(word_counts) for source, word_counts in sizes.items()}
    )
    rows = queries.source_mix(spark, medium_tables).collect()
    assert len(rows) == len(documents)
    for row in rows:
        assert (row.source_size, row.target) == (
            sum(sizes[row.source]),
            pytest.approx(targets[row.source]),
        )
        assert row.taken in {epochs * row.size for epochs in range(4)}
        allocated[row.source] += row.taken
    assert all(
        abs(allocated[source] - target) <= max(sizes[source])
        for source, target in targets.items()
    )


def test_page_text_matches_article_element(spark, large_tables):
    pages = values(
        queries.read_corpus_table(spark, large_tables, "pages"), "page_id", "html"
    )
    articles = {page_id: str(ArticleTextParser(html or "")) for page_id, html in pages}
    actual = values(
        queries.page_texts(spark, large_tables), "page_id", "text", "n_chars"
    )
    assert sorted(actual) == sorted(
        (page_id, text, len(text)) for page_id, text in articles.items()
    )

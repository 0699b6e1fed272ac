"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

from meterlake.llm import queries
from meterlake.llm.pii import find_pii, redact_pii
from tests.building import values
from tests.comparing import physical_plan
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, corpus, with_conflicting_columns


def digits(candidate):
    return [int(char) for char in candidate if char.isdigit()]


def is_card(candidate):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(candidate)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 9 <= len(digits(candidate)) <= 15,
    ),
}


def reference_report(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RECOGNIZERS.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(sum(span[2] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS),
        sha256(serialized.encode()).hexdigest(),
    )


def test_spans_match_reference_regexes_on_random_text(spark, tmp_path):
    parts = [
        "a@b.example",
        "10.0.0.1",
        "256",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
        " order ",
        *"@.-+ 07x😀\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(1500)]
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.pii_summary(spark, str(tmp_path))
    actual = values(
        report_df, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
    )
    assert sorted(actual) == [
        (doc_id, *reference_report(text)) for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(report_df))


def test_validates_checksums_and_disambiguates_by_context(spark):
    expected_kinds = {
        "GB82 WEST 1234 5698 7654 32": ["iban"],
        "GB83 WEST 1234 5698 7654 32": [],
        "routing 123456780": ["bank_routing"],
        "routing 123456781": [],
        "about 123456780": [],
        "call 202-555-0100": ["local_phone"],
        "part 202-555-0100": [],
        "123-45-6789": ["social_security"],
        "invoice 123-45-6789": [],
        "born 1990-01-31": ["birth_date"],
        "due 1990-01-31": [],
    }
    assert values(find_pii(corpus(spark, expected_kinds)), "spans.kind") == list(
        expected_kinds.values()
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    redactions = {
        "😀 a@b.example﻿ é 10.0.0.1!": "😀 [EMAIL]﻿ é [IP]!",
        "to x@10.0.0.1 now": "to [EMAIL] now",
        "a@b.example, " * 3000: "[EMAIL], " * 3000,
    }
    assert values(
        redact_pii(with_conflicting_columns(corpus(spark, redactions))), "text"
    ) == list(redactions.values())


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assert values(find_pii(odd_documents), "doc_id", "spans") == [
        (row[0], []) for row in EDGE_CASE_DOCUMENTS
    ]
    assert redact_pii(odd_documents).collect() == odd_documents.collect()
    assert find_pii(no_documents).isEmpty()

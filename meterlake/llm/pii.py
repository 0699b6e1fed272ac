"""PII detection and redaction using only built-in Spark SQL functions, in a single pass with no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context keywords raise or lower
their scores. The cost per text stays close to linear regardless of its length or number of spans.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import literal

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5

_TEXT = "make_valid_utf8(coalesce(string(text), ''))"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    Candidates are the leftmost non-overlapping matches of ``pattern``. ``valid`` is a SQL predicate on ``candidate``
    and its ``digits``; invalid candidates are dropped without retrying their substrings. ``score`` increases when a
    ``supporting`` keyword is nearby and decreases when an ``opposing`` keyword is.
    """

    kind: str
    pattern: str
    score: float
    valid: str = "true"
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()


def _digit_sum(term: str) -> str:
    """Build SQL that sums ``term`` over each ``digit`` and its ``place`` (0-based from the right)."""
    values = "transform(split(reverse(digits), ''), symbol -> int(symbol))"
    return f"aggregate(transform({values}, (digit, place) -> {term}), 0, (total, term) -> total + term)"


_LUHN_CHECK = (
    _digit_sum("if(place % 2 = 0, digit, 2 * digit - if(digit > 4, 9, 0))")
    + " % 10 = 0"
)
_ROUTING_CHECKSUM = _digit_sum("digit * array(1, 7, 3)[place % 3]") + " % 10 = 0"
_MOD_97_CHECK = (
    "aggregate(split(replace(substring(candidate, 5) || left(candidate, 4), ' '), ''), 0,"
    " (rest, symbol) -> (rest * if(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97) = 1"
)
_VALID_OCTETS = "forall(split(candidate, '[.]'), part -> part RLIKE '^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$')"
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")

# The lookbehinds and possessive quantifiers don't affect the matches. They stop the regex engine from rescanning a
# long run of letters or digits from every position, and from using a stack frame per repetition.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        supporting=("email", "mail", "contact", "write"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        valid=_VALID_OCTETS,
        supporting=("ip", "address", "host", "server", "client"),
        opposing=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        score=0.75,
        valid=f"length(digits) <= 19 AND {_LUHN_CHECK}",
        supporting=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "karte",
            "carte",
            "tarjeta",
        ),
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        valid="length(digits) BETWEEN 9 AND 15",
        supporting=_PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.85,
        valid=f"length(replace(candidate, ' ')) BETWEEN 15 AND 34 AND {_MOD_97_CHECK}",
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "social_security",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.55,
        valid="candidate NOT RLIKE '^(?:000|666|9)|-00-|-0000'",
        supporting=("ssn", "social security"),
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "bank_routing",
        r"[0-9](?<![\w-].)[0-9]{8}(?![\w-])",
        score=0.3,
        valid=_ROUTING_CHECKSUM,
        supporting=("routing", "aba", "bank"),
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        score=0.3,
        supporting=_PHONE_WORDS,
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "birth_date",
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})\b",
        score=0.2,
        supporting=(
            "born",
            "birth",
            "birthday",
            "dob",
            "geboren",
            "naissance",
            "nacimiento",
        ),
    ),
)


def find_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` scoring at least ``min_score`` for each row.

    Duplicate rows and null ids are preserved. Each span has ``kind``, ``start``, ``end`` (0-based code point offsets,
    end exclusive) and ``score``. Spans are sorted by start, then by recognizer order; different kinds may overlap.
    Null or empty text has no spans. With the defaults, context never suppresses a valid email address, IP address,
    card number or international phone number.
    """
    return documents.selectExpr(
        "doc_id", f"{_let('body', _TEXT, _spans_expr(recognizers, min_score))} AS spans"
    )


def redact_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans (including nulls) and all
    other columns are unchanged.
    """
    masked = _let(
        "spans",
        _spans_expr(recognizers, min_score),
        f"if(size(spans) = 0, text, {_redacted_text_expr()})",
    )
    return documents.withColumn("text", F.expr(_let("body", _TEXT, masked)))


def _spans_expr(recognizers: Sequence[Recognizer], min_score: float) -> str:
    """Build SQL for the sorted spans in ``body`` that reach ``min_score``, across all recognizers."""
    candidates = ", ".join(
        _scored_candidates_expr(recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    )
    accepted = f"sort_array(filter(concat({candidates}), span -> span.score >= {literal(float(min_score))}))"
    fields = ", ".join(
        f"'{name}', span.{name}" for name in ("kind", "start", "end", "score")
    )
    return f"transform({accepted}, span -> named_struct({fields}))"


def _scored_candidates_expr(recognizer: Recognizer, rank: int) -> str:
    """Build SQL for one recognizer's candidate spans, with a null score for invalid candidates.

    Offsets are prefix sums of the lengths of the matches and the gaps between them.
    """
    pattern = literal(recognizer.pattern)
    context = f"right(gaps[i], {CONTEXT_CHARACTERS}) || ' ' || left(gaps[i + 1], {CONTEXT_CHARACTERS})"
    adjustments = "".join(
        f" + if({context} RLIKE {literal(_keyword_pattern(keywords))}, {delta}, 0)"
        for keywords, delta in (
            (recognizer.supporting, CONTEXT_BONUS),
            (recognizer.opposing, -CONTEXT_PENALTY),
        )
        if keywords
    )
    is_valid = _let(
        "digits", "regexp_replace(candidate, '[^0-9]', '')", recognizer.valid
    )
    spans = (
        f"transform(found, (candidate, i) -> named_struct('start', ends[i + 1] - length(candidate), 'rank', {rank},"
        f" 'end', ends[i + 1], 'kind', {literal(recognizer.kind)},"
        f" 'score', if({is_valid}, double(least(1, {recognizer.score}{adjustments})), NULL)))"
    )
    ends = _prefix_scan_expr(
        "transform(found, (candidate, i) -> length(gaps[i]) + length(candidate))",
        "{} + {}",
    )
    with_offsets = _let(
        "gaps", f"split(body, {pattern}, -1)", _let("ends", ends, spans)
    )
    return _let(
        "found",
        f"regexp_extract_all(body, {pattern}, 0)",
        f"if(size(found) = 0, array(), {with_offsets})",
    )


def _redacted_text_expr() -> str:
    """Build SQL that replaces the ``spans`` in ``body`` with placeholders.

    The text is sliced as fixed-width UTF-32, so seeking to an offset doesn't require a scan.
    """

    def slice_expr(start: str, end: str) -> str:
        # Prepend a byte order mark for the decoder to consume, so it doesn't strip one that is part of the text.
        return f"decode(x'0000FEFF' || substring(wide, 4 * {start} + 1, 4 * ({end} - {start})), 'UTF-32')"

    placeholder = (
        f"{slice_expr('reach[i]', 'span.start')} || '[' || upper(span.kind) || ']'"
    )
    segments = f"array_join(transform(spans, (span, i) -> if(span.start < reach[i], '', {placeholder})), '')"
    redacted_text = (
        f"{segments} || {slice_expr('element_at(reach, -1)', 'length(body)')}"
    )
    running_max_end = _prefix_scan_expr(
        "transform(spans, span -> span.end)", "greatest({}, {})"
    )
    return _let(
        "wide", "encode(body, 'UTF-32')", _let("reach", running_max_end, redacted_text)
    )


def _prefix_scan_expr(values: str, op: str) -> str:
    """Build SQL for the prefix scan of an integer array, with a leading 0. ``op`` is a binary operator template.

    Each append copies the array, so results are accumulated in blocks of about sqrt(n) elements.
    """
    block_scan = (
        "aggregate(slice(items, block * width + 1, width), array(element_at(done, -1)),"
        f" (part, item) -> array_append(part, {op.format('element_at(part, -1)', 'item')}))"
    )
    block_indices = "sequence(0, int(size(items) / width))"
    scan = f"aggregate({block_indices}, array(0), (done, block) -> concat(done, slice({block_scan}, 2, width)))"
    return _let("items", values, _let("width", "int(sqrt(size(items))) + 1", scan))


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``.

    Spark doesn't eliminate common subexpressions inside lambda functions.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _keyword_pattern(keywords: Sequence[str]) -> str:
    return r"(?iU)\b(?:" + "|".join(rf"\Q{keyword}\E" for keyword in keywords) + r")\b"

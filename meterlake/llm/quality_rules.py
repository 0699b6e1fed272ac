"""Heuristic quality filtering backed by a ledger of per-document rule failures.

Scanning the corpus is the expensive step, so statistics are computed once per text and each rule's result is stored
as one bit of a 64-bit mask. Policies are also bitmasks, so evaluating a new policy or running a rule ablation only
reads the ledger.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import explode_rows, columns, literal
from meterlake.llm.batches import apply_text_udf
from meterlake.llm.text_statistics import STATISTICS_SCHEMA, measure

# Failure predicate for each rule, over the text statistics. A rule's position determines its bit index.
RULES = {
    "too_short": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "shouting": "2 * n_capitals > word_chars",
    "stuttering": "5 * n_stutters > n_words",
    "one_word_dominates": "3 * n_top_word > n_words",
    "few_letter_words": "10 * n_letter_words < 6 * n_words",
    "mostly_repeated_lines": "10 * n_dup_line_words > 3 * n_words",
    "many_repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "many_digits": "4 * n_digits > word_chars",
    "unfinished_lines": "4 * n_finished_lines < n_lines",
    "bullet_list": "10 * n_bullet_lines > 9 * n_lines",
    "trailing_off": "10 * n_ellipsis_lines > 3 * n_lines",
}


@dataclass(frozen=True)
class QualityPolicy:
    """Policy that accepts texts failing no ``fatal`` rule and at most ``max_warnings`` of the ``warnings`` rules."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    max_warnings: int = 0

    def keeps(self, rule_names: Sequence[str], bitmask: str = "failure_bits") -> str:
        """Return a SQL predicate that is true if ``bitmask``, whose bits map to ``rule_names``, passes the policy."""
        return (
            f"((({bitmask}) & {_rule_bitmask(self.fatal, rule_names)}L) = 0"
            f" AND bit_count(({bitmask}) & {_rule_bitmask(self.warnings, rule_names)}L) <= {self.max_warnings})"
        )


BASE_POLICY = QualityPolicy(version=1, fatal=("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    version=2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "shouting",
        "stuttering",
        "one_word_dominates",
        "few_letter_words",
        "mostly_repeated_lines",
    ),
    warnings=(
        "many_repeated_lines",
        "odd_word_length",
        "many_digits",
        "unfinished_lines",
        "bullet_list",
        "trailing_off",
    ),
    max_warnings=1,
)


def build_ledger(documents: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Return ``doc_id``, text statistics and ``failure_bits`` for each row, including duplicates and null ids.

    Rule names are stored in the ``failure_bits`` column metadata, which survives a Parquet round trip, so a persisted
    ledger stays readable when the rules change. Null and empty texts have no words and fail ``too_short``.
    """
    return _evaluate_rules(documents, F.col("doc_id"), rules)


def verdict(ledger: DataFrame, policy: QualityPolicy) -> Column:
    """Return a boolean column that is true for ledger rows that pass the policy."""
    return F.expr(policy.keeps(_rule_names(ledger)))


def apply_policy(ledger: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the ledger."""
    return ledger.withColumns(
        {"kept": verdict(ledger, policy), "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    documents: DataFrame,
    policy: QualityPolicy = PROSE_POLICY,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Return the rows that pass the policy, unchanged.

    Each row is stored as a struct in its ledger entry to avoid a shuffle.
    """
    ledger = _evaluate_rules(documents, F.struct("*").alias("row"), rules)
    return ledger.filter(verdict(ledger, policy)).select("row.*")


def compute_ablations(
    ledger: DataFrame, policies: Iterable[QualityPolicy] = (BASE_POLICY, PROSE_POLICY)
) -> DataFrame:
    """Compute the effect of removing each rule from each policy. An empty ledger produces no rows.

    For each ``policy_version`` and ``rule``, ``kept`` counts the documents that pass the full policy and ``failing``
    those that fail the rule. ``rescued`` and ``rescued_words`` count the additional documents and words that would
    pass without the rule. All metrics derive from a single aggregation of the ledger by bitmask.
    """
    rule_names = _rule_names(ledger)
    mask_counts = ledger.groupBy("failure_bits").agg(
        *columns(documents="count(*)", words="sum(n_words)")
    )
    ablations = explode_rows(
        {
            "policy_version": str(policy.version),
            "rule": literal(rule),
            "fails": f"(failure_bits & {_rule_bitmask([rule], rule_names)}L) != 0",
            "keeps": policy.keeps(rule_names),
            "would_keep": policy.keeps(
                rule_names, f"failure_bits & ~{_rule_bitmask([rule], rule_names)}L"
            ),
        }
        for policy in policies
        for rule in (*policy.fatal, *policy.warnings)
    )
    totals = columns(
        kept="sum(if(keeps, documents, 0))",
        failing="sum(if(fails, documents, 0))",
        rescued="sum(if(would_keep AND NOT keeps, documents, 0))",
        rescued_words="sum(if(would_keep AND NOT keeps, words, 0))",
    )
    return (
        mask_counts.selectExpr("documents", "words", ablations)
        .groupBy("policy_version", "rule")
        .agg(*totals)
    )


def _evaluate_rules(
    documents: DataFrame, passthrough_col: Column, rules: Mapping[str, str]
) -> DataFrame:
    if not 0 < len(rules) < 64:
        raise ValueError("a ledger holds 1 to 63 rules")
    bitmask = " | ".join(
        f"if({predicate}, {1 << bit}L, 0L)"
        for bit, predicate in enumerate(rules.values())
    )
    stats_df = documents.select(
        passthrough_col, apply_text_udf(measure, STATISTICS_SCHEMA).alias("statistics")
    )
    flattened_df = stats_df.select(stats_df.columns[0], "statistics.*")
    return flattened_df.select(
        "*", F.expr(bitmask).alias("failure_bits", metadata={"rules": list(rules)})
    )


def _rule_names(ledger: DataFrame) -> list[str]:
    return ledger.schema["failure_bits"].metadata["rules"]


def _rule_bitmask(rules: Sequence[str], rule_names: Sequence[str]) -> int:
    if unknown := set(rules) - set(rule_names):
        raise LookupError(f"the ledger was built without {sorted(unknown)}")
    return sum(1 << bit for bit, name in enumerate(rule_names) if name in rules)

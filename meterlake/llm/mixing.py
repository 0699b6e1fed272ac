"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for a few epochs. A document's virtual finish
time is ``cumulative words of its source / the source's target``. Sorting all queues by that time interleaves them
so that the target proportions hold throughout the mix, as well as overall.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import columns, literal
from meterlake.llm.frames import (
    ROW_KEY,
    fetch_rows,
    left_join_null_safe,
    store,
    store_and_measure,
    with_running_total,
)
from meterlake.operators.combine import broadcast_if_small

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``schedule`` has a row per document occurrence, with its ``epoch`` and ``position`` in words."""

    corpus: DataFrame
    sizes: DataFrame
    schedule: DataFrame

    def allocation(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        allocated_words = self.schedule.groupBy("row_no").agg(
            *columns(taken="sum(size)")
        )
        return self.sizes.join(allocated_words, "row_no", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self, position_column: str | None = None) -> DataFrame:
        """Return each input row once per occurrence. Set ``position_column`` to add a sort key for the mix order."""
        positions = self.schedule.groupBy("row_no", "row_key").agg(
            *columns(positions="collect_list(position)")
        )
        rows = fetch_rows(self.corpus, positions).selectExpr(
            "row", "explode(positions) AS position"
        )
        if position_column:
            rows = rows.withColumn(
                "row", F.col("row").withField(position_column, F.col("position"))
            )
        return rows.select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of at most ``budget`` words, defaulting to the total word count of the documents.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source, and sources without a
    positive weight are excluded. The budget is allocated by weight, with each target capped at ``max_epochs`` times
    its source's size and the excess redistributed. Documents are never split, so a source ends within one document
    of its target. Texts without words are skipped, and duplicate rows count separately. The plan is deterministic
    for given rows and seed, regardless of row order or partitioning.
    """
    sizes, metrics = store_and_measure(
        documents.selectExpr(
            "doc_id",
            "source",
            f"bigint(coalesce(regexp_count(text, {literal(_WORD)}), 0)) AS size",
            f"xxhash64({seed}L, doc_id, text) AS draw",
            f"{ROW_KEY} AS row_key",
            "monotonically_increasing_id() AS row_no",
        ),
        words="coalesce(sum(size), 0)",
    )
    budget = metrics["words"] if budget is None else budget
    targets = broadcast_if_small(
        _allocate_word_budget(sizes, weights, budget, max_epochs)
    )
    sort_keys = ["draw", "row_key", "row_no"]
    shuffled = with_running_total(
        sizes.filter("size > 0"), "in_epoch", "size", sort_keys, within=["source"]
    )
    queued = (
        left_join_null_safe(shuffled, targets, ["source"])
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .withColumn("served", F.expr("epoch * source_size + in_epoch"))
        .filter("served - size < target")
        .selectExpr(
            "row_no",
            "row_key",
            "doc_id",
            "source",
            "size",
            "epoch",
            "served",
            "served / target AS finish",
        )
    )
    interleaved = with_running_total(
        queued, "mixed", "size", ["finish", "source", "served"]
    )
    schedule = interleaved.filter(F.col("mixed") <= budget).selectExpr(
        "row_no",
        "row_key",
        "doc_id",
        "source",
        "size",
        "epoch",
        "mixed - size AS position",
    )
    return Mix(documents, left_join_null_safe(sizes, targets, ["source"]), schedule)


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Build weights for :func:`plan_mix` by repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = documents.selectExpr("source", "source IS NULL AS unnamed").distinct()
    ranked = with_running_total(sources, "place", "1", ["unnamed", "source"])
    weight = F.lit([float(value) for value in cycle])[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _allocate_word_budget(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling, returning ``source``, ``source_size`` and ``target``.

    Each iteration raises the words per unit of weight, until no further sources are exhausted.
    """
    totals = sizes.groupBy("source").agg(
        *columns(source_size="sum(size)", supply=f"{max_epochs} * sum(size)")
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(*columns(weight="double(max(weight))"))
    )
    sources = store(left_join_null_safe(totals, positive_weights, ["source"]))
    quota, num_exhausted = "0d", -1
    while True:
        is_exhausted = f"supply < {quota}"
        state = (
            sources.filter("weight > 0")
            .selectExpr(
                f"count_if({is_exhausted}) AS exhausted",
                f"sum(if({is_exhausted}, supply, 0)) AS given",
                f"sum(if({is_exhausted}, 0, weight)) AS weight",
            )
            .first()
        )
        if state.exhausted <= num_exhausted or not state.weight:
            return sources.selectExpr(
                "source",
                "source_size",
                f"if(weight > 0, least(supply, {quota}), 0d) AS target",
            )
        quota = f"{budget - state.given} * weight / {literal(state.weight)}"
        num_exhausted = state.exhausted

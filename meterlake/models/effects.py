"""Additive models, stored as a table of ``term``, ``key`` and ``effect``.

Each term groups trips by a key, such as pickup zone, and each group has an effect. Scoring is one lookup join per
term, so it needs neither Python UDFs nor feature vectors.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from meterlake.functions.expressions import literal
from meterlake.operators.combine import broadcast_if_small, union_by_name
from meterlake.sources.parquet import write_parquet

_BASE = "'base'"


def store_effects(intercept: float, effects: DataFrame, path: str) -> None:
    """Write the intercept and group effects to Parquet."""
    base = effects.sparkSession.range(1).selectExpr(
        f"{_BASE} AS term", "id AS key", f"{literal(intercept)} AS effect"
    )
    write_parquet(union_by_name([base, effects]).hint("rebalance"), path)


def with_effects(trips: DataFrame, terms: Mapping[str, str], path: str) -> DataFrame:
    """Add ``fitted``: the saved intercept plus the trip's effect for each term. Null and unseen keys contribute 0."""
    model_df = trips.sparkSession.read.schema(
        "term string, key bigint, effect double"
    ).parquet(path)
    effects = broadcast_if_small(model_df)
    intercept = effects.filter(f"term = {_BASE}").first().effect
    scored = trips.selectExpr("*", f"{literal(intercept)} AS fitted")
    for name, join_key in terms.items():
        scored = add_effect(scored, join_key, effects.filter(f"term = {literal(name)}"))
    return scored


def add_effect(df: DataFrame, join_key: str, effects: DataFrame) -> DataFrame:
    """Add one term's effects to the ``fitted`` column."""
    return (
        df.selectExpr("*", f"bigint({join_key}) AS key")
        .join(effects.selectExpr("key", "effect"), "key", "left")
        .selectExpr(
            "* EXCEPT (key, effect, fitted)", "fitted + coalesce(effect, 0) AS fitted"
        )
    )

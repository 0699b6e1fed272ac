"""Helpers for building SQL expressions and using them with the DataFrame API."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` or ``agg``, in the order given."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote and escape a column or table name for use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles and datetimes become ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def fails(condition: str) -> str:
    """Build a predicate that is true where the condition is false or null."""
    return f"(({condition}) IS NOT TRUE)"


def is_in(value: str, options: Iterable[str | int | date]) -> str:
    """Build an IN predicate, or ``false`` if ``options`` is empty."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "false"


def code_to_label(
    code: str, labels: Mapping[int, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that maps a code to its label."""
    cases = " ".join(
        f"WHEN {key} THEN {literal(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {cases} ELSE {literal(otherwise)} END"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes an input row into ``rows``, each a mapping of column name to expression."""
    structs = (
        ", ".join(f"{literal(name)}, {sql}" for name, sql in row.items())
        for row in rows
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )

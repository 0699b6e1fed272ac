"""Declarative column tests for source tables: not null, unique, accepted values and relationships."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from meterlake.functions.expressions import (
    explode_rows,
    columns,
    literal,
    is_in,
    quoted,
)
from meterlake.functions.rules import PAYMENT_CODES, RATE_CODES
from meterlake.operators.combine import union_by_name
from meterlake.operators.quality import verdict
from meterlake.schemas import DROPOFF, PICKUP


@dataclass(frozen=True)
class ColumnTest:
    """A data quality test on one column of a named table."""

    name: ClassVar[str]
    table: str
    column: str


class RowTest(ColumnTest):
    """A test evaluated independently on each row. All row tests on a table share one scan."""

    def fails(self) -> str:
        """Return a SQL predicate that is true for failing rows."""
        raise NotImplementedError


class ValueTest(ColumnTest):
    """A test on a column's distinct values, which are pre-aggregated before any shuffle or join."""

    def judge(
        self, value_counts: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Add a ``fails`` flag to a DataFrame with ``value`` and ``occurrences`` columns."""
        raise NotImplementedError


class NotNull(RowTest):
    """Rows fail if the column is null."""

    name = "not_null"

    def fails(self) -> str:
        return f"{quoted(self.column)} IS NULL"


@dataclass(frozen=True)
class AcceptedValues(RowTest):
    """Rows fail if the column is non-null and not in ``values``. Strings must match exactly."""

    name = "accepted_values"
    values: Sequence[str | int]

    def fails(self) -> str:
        return f"{quoted(self.column)} IS NOT NULL AND NOT {is_in(quoted(self.column), self.values)}"


class Unique(ValueTest):
    """Every row with a duplicated value fails."""

    name = "unique"

    def judge(
        self, value_counts: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        return value_counts.selectExpr("*", "occurrences > 1 AS fails")


@dataclass(frozen=True)
class Relationship(ValueTest):
    """Referential integrity test. Rows fail if their value is missing from the parent table's column."""

    name = "relationships"
    parent_table: str
    parent_column: str

    def judge(
        self, value_counts: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        parent_keys = (
            tables[self.parent_table]
            .selectExpr(f"{quoted(self.parent_column)} AS parent")
            .distinct()
        )
        joined = value_counts.join(
            parent_keys, value_counts["value"] == parent_keys["parent"], "left"
        )
        return joined.selectExpr("*", "parent IS NULL AS fails")


SOURCE_TESTS = (
    NotNull("raw_trips", "vendorid"),
    NotNull("raw_trips", PICKUP),
    NotNull("raw_trips", DROPOFF),
    NotNull("raw_trips", "passenger_count"),
    NotNull("zone_lookup", "borough"),
    Unique("zone_lookup", "locationid"),
    Unique("zone_lookup", "zone_name"),
    AcceptedValues("raw_trips", "payment_type", PAYMENT_CODES),
    AcceptedValues("raw_trips", "ratecodeid", RATE_CODES),
    AcceptedValues("raw_trips", "store_and_fwd_flag", ("Y", "N")),
    Relationship("raw_trips", "pulocationid", "zone_lookup", "locationid"),
    Relationship("raw_trips", "dolocationid", "zone_lookup", "locationid"),
)


def run_column_tests(
    tables: Mapping[str, DataFrame], tests: Sequence[ColumnTest] = SOURCE_TESTS
) -> DataFrame:
    """Return one row per test with its failing row count and status. Nulls only fail not-null tests."""
    row_tests_by_table: dict[str, list[RowTest]] = {}
    results = []
    for test in tests:
        if isinstance(test, RowTest):
            row_tests_by_table.setdefault(test.table, []).append(test)
        else:
            results.append(_run_value_test(test, tables))
    results += [
        _run_row_tests(row_tests, tables[name])
        for name, row_tests in row_tests_by_table.items()
    ]
    return union_by_name(results).selectExpr(
        "*", f"{verdict('failing_rows = 0')} AS status"
    )


def _result_exprs(
    test: ColumnTest, failing_rows: str, total_rows: str
) -> dict[str, str]:
    return {
        "table_name": literal(test.table),
        "column_name": literal(test.column),
        "test_name": literal(test.name),
        "failing_rows": failing_rows,
        "total_rows": total_rows,
    }


def _run_row_tests(tests: Sequence[RowTest], df: DataFrame) -> DataFrame:
    failure_counts = {
        f"failing_{index}": f"count_if({test.fails()})"
        for index, test in enumerate(tests)
    }
    results = explode_rows(
        _result_exprs(test, count_col, "all_rows")
        for test, count_col in zip(tests, failure_counts)
    )
    return df.agg(*columns(all_rows="count(*)", **failure_counts)).selectExpr(results)


def _run_value_test(test: ValueTest, tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = (
        tables[test.table]
        .groupBy(*columns(value=quoted(test.column)))
        .agg(*columns(occurrences="count(*)"))
    )
    failing_rows = (
        "coalesce(sum(occurrences) FILTER (WHERE fails AND value IS NOT NULL), 0)"
    )
    return test.judge(counts, tables).agg(
        *columns(**_result_exprs(test, failing_rows, "coalesce(sum(occurrences), 0)"))
    )

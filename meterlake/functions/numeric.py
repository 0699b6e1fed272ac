"""Rounding and ratio expressions that behave the same with and without ANSI mode."""

INFINITY = "double('inf')"

# Slightly above 100, so half-cent amounts round away from zero despite floating-point error.
_CENTS_PER_DOLLAR = "100.00000000000004D"

# Below this magnitude, doubles have enough precision to distinguish every half cent from adjacent values.
_HALF_CENT_RANGE = "1e12"


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return f"(abs({value}) < {INFINITY})"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def round2(value: str) -> str:
    """Round an aggregate to two decimals, with ties away from zero.

    Rounding to eight decimals first removes floating-point summation error, so a mean that falls on a
    half cent rounds the same way regardless of partitioning.
    """
    return f"round(round({value}, 8), 2)"


def sum_money(amount: str) -> str:
    """Return the unrounded sum of a monetary amount, or 0 if there are no values.

    A plain sum over billions of dollars accumulates cents of floating-point error that varies between runs. Whole
    cents add up exactly in any order, so they are summed separately from fractional cents.
    """
    cents = f"rint({amount} * 100)"
    return f"coalesce(sum({cents}) / 100 + sum({amount} - {cents} / 100), 0)"


def rounded_sum(amount: str) -> str:
    """Return :func:`sum_money` rounded to two decimals."""
    return round2(sum_money(amount))


def to_cents(amount: str) -> str:
    """Convert a recorded amount to whole cents, with ties away from zero; null if non-finite or on bigint overflow."""
    return f"try_cast(rint({amount} * {_CENTS_PER_DOLLAR}) AS bigint)"


def round_ratio(column: str) -> str:
    """Build a faster equivalent of ``round(column, 2)`` for row-level use.

    Spark's ``round`` converts each double to a string and parses it as a BigDecimal. Comparing the value with the
    nearest half cent gives the same result in a few arithmetic operations.
    """
    magnitude = f"abs({column})"
    floor_cents = f"floor({magnitude} * 100)"
    rounded = f"signum({column}) * ({floor_cents} + double({magnitude} >= ({floor_cents} + 0.5D) / 100)) / 100 + 0D"
    return f"if({magnitude} < {_HALF_CENT_RANGE}, {rounded}, round({column}, 2))"


def percent(part: str, total: str) -> str:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return f"try_divide(100D * ({part}), {total})"


def try_cast_integer(value: str, integer_type: str) -> str:
    """Cast a value to an integer type, returning null if it is fractional, NaN, infinite or out of range."""
    return f"if({value} = rint({value}) AND {value} < {2**63}D, try_cast({value} AS {integer_type}), NULL)"

"""Arithmetic that returns null instead of raising, and exact integer sums and means."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_change(start: Column, end: Column) -> Column:
    """Return the percent change from ``start`` to ``end``, or null if ``start`` is 0."""
    return F.try_divide(end - start, start) * 100


def round_half_away(value: Column, decimals: int) -> Column:
    """Round like ``F.round``, which uses a double's shortest decimal form, so 1.005 gives 1.01.

    Converting to that form is slow and only matters near a tie. Elsewhere, floating-point
    arithmetic gives the same result.
    """
    if not 0 <= decimals <= 15:
        return F.round(value, decimals)
    scaled = value * 10.0**decimals
    is_safe = (F.abs(scaled) < 1e9) & (F.abs(scaled - F.rint(scaled)) < 0.49999)
    return F.when(is_safe, F.rint(scaled) / 10.0**decimals + 0.0).otherwise(
        F.round(value, decimals)
    )


def decimal_sum(name: str) -> Column:
    """Return the exact sum of an integer column as a single aggregate, for use over a window."""
    return F.sum(F.col(name).cast("decimal(28, 0)"))


def exact_sum(name: str) -> Column:
    """Return the exact sum of a 64-bit column as a decimal, regardless of row order.

    Adding decimals row by row is slow, so each value is split into 16-bit parts. These are summed
    as longs, which cannot overflow below 10**14 rows, and recombined once per group.
    """
    parts = {
        shift: f"shiftright(bigint(`{name}`), {shift}) & 65535" for shift in (0, 16, 32)
    }
    parts[48] = f"shiftright(bigint(`{name}`), 48)"
    sums = (
        f"CAST(sum({part}) AS DECIMAL(19, 0)) * {2**shift}BD"
        for shift, part in parts.items()
    )
    return F.expr(" + ".join(sums))


def whole_sum(name: str) -> Column:
    """Return the sum of an integer column, or null if it overflows 64 bits."""
    return exact_sum(name).try_cast("long")


def integer_quotient(total: Column, count: Column) -> Column:
    """Divide an exact sum by its count, truncating toward zero.

    Decimal division is slow, so it is only used for sums that overflow 64 bits.
    """
    divisor = F.when(count > 0, count)
    return F.coalesce(
        F.call_function("div", total.try_cast("long"), divisor),
        F.call_function("div", total, divisor),
    )


def whole_mean(name: str) -> Column:
    """Return the mean of an integer column, truncated toward zero."""
    return integer_quotient(exact_sum(name), F.count(name))


def has_multiple_values(name: str) -> Column:
    """Check if a group has multiple distinct values. Safer than comparing variance to zero."""
    return F.min(name) < F.max(name)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two null-free columns, or null if either is constant."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )

"""Strict parsers for CSV text fields. Malformed values become null, with ANSI mode on or off.

Spark's own casts are too permissive for prices: they accept ``NaN``, ``1f`` and ``0x1p3`` as
numbers and ``2021`` as a date. Each parser takes a column name and aliases its result to it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_EXPORTED_NUMBER_PATTERN = r"\A(?:[ 0-9.eE+-]++|-?Infinity)\z"
_DIGITS_PATTERN = r"\A[0-9]++\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[ T]|\z)"
_LONG_FRACTION_PATTERN = r"([1-9][0-9]*+\.[0-9]{18}|\.0*+[0-9]{19})[0-9]+"


def _fast_parse_number_sql(column: str) -> str:
    """Build SQL that parses most numbers at half the cost of a regex, with null for the rest.

    Text that starts with a sign, point or digit and still parses with an exponent appended is a
    plain decimal, and the length limit ensures that it is finite.
    """
    return f"""CASE WHEN {column} >= '+' AND {column} < ':' AND octet_length({column}) < 300
                    THEN try_cast({column} || 'e0' AS DOUBLE) END"""


def _regex_parse_number_sql(column: str) -> str:
    value = f"try_cast({column} AS DOUBLE)"
    return f"""CASE WHEN {column} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('Infinity')
                    THEN {value} END"""


def parse_price(name: str) -> Column:
    """Parse a finite decimal number, with optional sign, point and exponent, as a double."""
    column = f"`{name}`"
    return F.expr(
        f"coalesce({_fast_parse_number_sql(column)}, {_regex_parse_number_sql(column)}) AS {column}"
    )


def parse_if_number(name: str) -> Column:
    """Parse like ``parse_price``, but avoid slow failed casts on mostly non-numeric columns."""
    return F.expr(f"{_regex_parse_number_sql(f'`{name}`')} AS `{name}`")


def parse_statistic(name: str) -> Column:
    """Parse a computed double from an export. Unlike a price, it may be infinite from overflow."""
    column = f"`{name}`"
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_EXPORTED_NUMBER_PATTERN}' THEN try_cast({column} AS DOUBLE) END AS {column}"
    )


def parse_volume(name: str) -> Column:
    """Parse a decimal number as a bigint, truncating toward zero. Return null on overflow.

    The value is cast via a decimal, because a double would lose precision above 2**53. Fractional
    digits that the decimal cannot hold are dropped first, so that they cannot round the value up.
    """
    column = f"`{name}`"
    truncated = f"regexp_replace({column}, r'{_LONG_FRACTION_PATTERN}', '$1')"
    return F.expr(
        f"""CASE WHEN {column} RLIKE r'{_DIGITS_PATTERN}' THEN try_cast({column} AS BIGINT)
                 WHEN {column} NOT RLIKE r'{_NUMBER_PATTERN}' THEN NULL
                 WHEN abs(try_cast({column} AS DOUBLE)) < 1 THEN 0
                 ELSE try_cast(try_cast({truncated} AS DECIMAL(38, 19)) AS BIGINT) END AS {column}"""
    )


def parse_date(name: str) -> Column:
    """Parse a valid year-month-day date, ignoring any time after a space or ``T``."""
    column = f"`{name}`"
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_DATE_PATTERN}' THEN try_cast({column} AS DATE) END AS {column}"
    )


def parse_text(name: str) -> Column:
    """Return the text unchanged, or null if it is empty."""
    column = f"`{name}`"
    return F.expr(f"CASE WHEN {column} != '' THEN {column} END AS {column}")

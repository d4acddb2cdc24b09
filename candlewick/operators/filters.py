"""Row filters."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_ticker(df: DataFrame, substring: str) -> DataFrame:
    """Return rows whose ticker contains the literal ``substring`` (case-sensitive)."""
    return df.filter(F.col("ticker").contains(substring))


def null_safe_isin(col_name: str, values: Collection) -> Column:
    """Like ``isin``, but null counts as a value, so the result is never null."""
    column = F.col(col_name)
    non_null_values = [value for value in values if value is not None]
    return F.when(column.isNull(), None in values).otherwise(
        column.isin(non_null_values)
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown, for columns parsed from text.

    Catalyst pushes a regular filter below the parsing projection, so each referenced field is
    parsed twice even though no file format can evaluate the predicate. Generators are not pushed
    down.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.withColumn("_kept", filter_generator).drop("_kept")


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return filter_without_pushdown(
        df, F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
    )

"""Aggregates aliased as ``<statistic>_<column>``, the naming convention of all reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from candlewick.functions.arithmetic import (
    exact_sum,
    whole_mean,
    integer_quotient,
    whole_sum,
)

_DOUBLE_AGGREGATES = {"average": F.avg, "sum": F.sum, "max": F.max, "min": F.min}
_INTEGRAL_AGGREGATES = {**_DOUBLE_AGGREGATES, "average": whole_mean, "sum": whole_sum}


def stats(column: str, *names: str) -> list[Column]:
    """Build the requested aggregates (``average``, ``sum``, ``max``, ``min``), ignoring nulls."""
    return [
        _DOUBLE_AGGREGATES[name](column).alias(f"{name}_{column}") for name in names
    ]


def whole_stats(column: str, *names: str) -> list[Column]:
    """Build integer ``stats``: the mean truncates toward zero and the sum is null on overflow."""
    return [
        _INTEGRAL_AGGREGATES[name](column).alias(f"{name}_{column}") for name in names
    ]


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.select(column).schema[0].dataType, IntegralType)


def compute_partial_aggregates(
    df: DataFrame, keys: Sequence[str | Column], names: Sequence[str]
) -> DataFrame:
    """Pre-aggregate columns by key so that ``figures`` can roll them up to any coarser grain."""

    def build_partial_aggregate(name: str) -> Column:
        total = exact_sum(name) if _is_integral(df, name) else F.sum(name)
        aggregates = {
            "count": F.count(name),
            "sum": total,
            "max": F.max(name),
            "min": F.min(name),
        }
        return F.struct(*(expr.alias(stat) for stat, expr in aggregates.items()))

    return df.groupBy(*keys).agg(
        *(build_partial_aggregate(name).alias(name) for name in names)
    )


def figures(df: DataFrame, name: str, *stat_names: str) -> list[Column]:
    """Build ``stats`` or ``whole_stats`` by column type, over raw bars or partial aggregates."""
    if not isinstance(df.schema[name].dataType, StructType):
        return (whole_stats if _is_integral(df, name) else stats)(name, *stat_names)
    total = F.sum(f"{name}.sum")
    count = F.sum(f"{name}.count")
    merged = {"max": F.max(f"{name}.max"), "min": F.min(f"{name}.min")}
    if _is_integral(df, f"{name}.max"):
        merged |= {
            "sum": total.try_cast("long"),
            "average": integer_quotient(total, count),
        }
    else:
        merged |= {"sum": total, "average": F.try_divide(total, count)}
    return [merged[stat].alias(f"{stat}_{name}") for stat in stat_names]

"""Skew-tolerant running totals within groups of any size.

A window function processes each group in one task, which becomes a straggler when one ticker
dominates the table. Here regular keys use a standard window, while hot keys are range-partitioned
into slices. Each slice computes its own window and then adds the totals of the preceding slices.
Slice boundaries use the full sort key, so even a long run of tied values is split.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, NumericType

from candlewick.functions.arithmetic import decimal_sum
from candlewick.operators.skew import HotKeys, find_hot_keys
from candlewick.sources.scratch import materialize

_SAMPLES_PER_SLICE = 16


class RunningTotals(NamedTuple):
    """Aggregates of the non-null values up to and including the current row.

    Integral values are summed as decimals, and non-numeric values have a null sum.
    """

    count: Column
    sum: Column
    max: Column
    min: Column


@dataclass(frozen=True)
class RunningWindowSpec:
    """The input column, sort order and output columns of a running aggregation.

    Rows are sorted by ``largest_first`` (descending, nulls last), if given, and then by ``order``
    (ascending, nulls first). Together these must uniquely identify a row within its group.
    ``figures`` maps the running totals of ``value`` to the output columns.
    """

    value: str
    order: Sequence[str]
    figures: Callable[[RunningTotals], dict[str, Column]]
    largest_first: str | None = None


def with_running_totals(
    df: DataFrame,
    key: str | None,
    *specs: RunningWindowSpec,
    bucket: Column | None = None,
) -> DataFrame:
    """Add each spec's output columns, partitioned by ``key``, or over all rows if it is None.

    Specs passed together share one shuffle of the regular keys. ``df`` is scanned more than once
    and its hot-key rows are materialized with their slice IDs, so it should be a table projection
    with only the required columns.

    ``bucket`` is an expression derived from the key. If given, the shuffle puts each bucket's
    regular keys in one partition, so writing them by bucket needs no second shuffle.
    """
    if key is None:
        single_group_df = df.withColumn("_whole", F.lit(0))
        return with_running_totals(single_group_df, "_whole", *specs).drop("_whole")

    hot_keys = find_hot_keys(df, key)
    regular_df = df.filter(~hot_keys.matches()) if hot_keys else df
    partition_cols = [key]
    if bucket is not None:
        regular_df = regular_df.withColumn("_bucket", bucket).repartition("_bucket")
        partition_cols = ["_bucket", key]
    for spec in specs:
        regular_df = _with_output_columns(
            _with_window_totals(regular_df, partition_cols, spec),
            spec,
            _total_columns("own"),
        )
    regular_df = regular_df.drop("_bucket")
    if not hot_keys:
        return regular_df

    hot_df = df.filter(hot_keys.matches())
    slice_cols = [f"_slice{n}" for n in range(len(specs))]
    for spec, boundaries, slice_col in zip(
        specs, _sample_slice_boundaries(hot_df, hot_keys, specs), slice_cols
    ):
        hot_df = _with_slice_id(hot_df, key, spec, boundaries).withColumnRenamed(
            "_slice", slice_col
        )
    materialized_df = sliced_df = materialize(hot_df)
    for spec, slice_col in zip(specs, slice_cols):
        offsets = _compute_slice_offsets(
            materialized_df.withColumnRenamed(slice_col, "_slice"), key, spec
        )
        sliced_df = _apply_slice_offsets(
            sliced_df.withColumnRenamed(slice_col, "_slice"), offsets, key, spec
        )
    return regular_df.unionByName(sliced_df)


def _total_column_names(prefix: str) -> list[str]:
    return [f"_{prefix}_{field}" for field in RunningTotals._fields]


def _total_columns(prefix: str) -> RunningTotals:
    return RunningTotals(*map(F.col, _total_column_names(prefix)))


def _is_integral(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.schema[col_name].dataType, IntegralType)


def _aggregate_exprs(df: DataFrame, value_col: str) -> dict[str, Column]:
    is_numeric = isinstance(df.schema[value_col].dataType, NumericType)
    sum_input = F.col(value_col) if is_numeric else F.lit(None).cast("double")
    sum_expr = (
        decimal_sum(value_col) if _is_integral(df, value_col) else F.sum(sum_input)
    )
    return dict(
        zip(
            _total_column_names("own"),
            (F.count(value_col), sum_expr, F.max(value_col), F.min(value_col)),
        )
    )


def _with_window_totals(
    df: DataFrame, partition_cols: list[str], spec: RunningWindowSpec
) -> DataFrame:
    desc_order = [F.desc_nulls_last(spec.largest_first)] if spec.largest_first else []
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*desc_order, *spec.order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggregates = _aggregate_exprs(df, spec.value)
    return df.withColumns(
        {name: expr.over(cumulative_window) for name, expr in aggregates.items()}
    )


def _with_output_columns(
    df: DataFrame, spec: RunningWindowSpec, totals: RunningTotals
) -> DataFrame:
    return df.withColumns(spec.figures(totals)).drop(
        *_total_column_names("own"), *_total_column_names("earlier")
    )


def _sort_key(df: DataFrame, key: str, spec: RunningWindowSpec) -> Column:
    """Build a struct that, sorted ascending, orders rows by ``key`` and then by the spec."""
    fields = [F.col(key)]
    if spec.largest_first:
        desc_col = F.col(spec.largest_first)
        if _is_integral(df, spec.largest_first):
            fields += [desc_col.isNull(), F.bitwise_not(desc_col)]
        else:
            fields += [desc_col.isNull(), ~F.isnan(desc_col), -desc_col]
    fields += map(F.col, spec.order)
    return F.struct(*(field.alias(f"k{index}") for index, field in enumerate(fields)))


def _sample_slice_boundaries(
    hot_df: DataFrame, hot_keys: HotKeys, specs: Sequence[RunningWindowSpec]
) -> list[list[str]]:
    """Return, per spec, ascending JSON sort keys that split the hot-key rows into even slices.

    The sample size scales with the number of shuffle partitions, not the row count.
    """
    step = min(_SAMPLES_PER_SLICE, hot_keys.piece_rows)

    def build_boundaries(spec: RunningWindowSpec) -> Column:
        sample = F.sort_array(F.collect_list(_sort_key(hot_df, hot_keys.key, spec)))
        boundaries = F.filter(sample, lambda _, index: (index + 1) % step == 0)
        return F.transform(boundaries, lambda sort_key: F.to_json(sort_key))

    return list(
        hot_df.sample(step / hot_keys.piece_rows, seed=0)
        .agg(*map(build_boundaries, specs))
        .first()
    )


def _with_slice_id(
    df: DataFrame, key: str, spec: RunningWindowSpec, boundaries: list[str]
) -> DataFrame:
    """Add ``_slice``: the number of boundaries at or before the row, via unrolled binary search.

    The boundaries are literals in the plan, so slice assignment is deterministic on task retry.
    """
    df = df.withColumns({"_sort_key": _sort_key(df, key, spec), "_slice": F.lit(0)})
    boundary_schema = ArrayType(df.schema["_sort_key"].dataType)
    slice_id = F.col("_slice")
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        midpoint = F.get(
            F.from_json(F.lit(f"[{','.join(midpoints)}]"), boundary_schema), slice_id
        )
        in_upper_half = F.when(midpoint <= F.col("_sort_key"), 1).otherwise(0)
        df = df.withColumn("_slice", 2 * slice_id + in_upper_half)
    return df.drop("_sort_key")


def _compute_slice_offsets(
    df: DataFrame, key: str, spec: RunningWindowSpec
) -> DataFrame:
    """Return one row per hot key and slice, with the totals of that key's preceding slices."""
    aggregates = _aggregate_exprs(df, spec.value)
    slice_totals_df = df.groupBy(key, "_slice").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = _total_columns("own")
    merge_exprs = (
        F.sum(slice_totals.count),
        F.sum(slice_totals.sum),
        F.max(slice_totals.max),
        F.min(slice_totals.min),
    )
    return slice_totals_df.select(
        F.col(key).alias("_for_key"),
        F.col("_slice").alias("_for_slice"),
        *(
            expr.over(preceding_window).alias(name)
            for expr, name in zip(merge_exprs, _total_column_names("earlier"))
        ),
    )


def _apply_slice_offsets(
    df: DataFrame, offsets: DataFrame, key: str, spec: RunningWindowSpec
) -> DataFrame:
    slice_totals = _total_columns("own")
    preceding_totals = _total_columns("earlier")
    totals = RunningTotals(
        count=slice_totals.count + F.coalesce(preceding_totals.count, F.lit(0)),
        sum=F.coalesce(
            preceding_totals.sum + slice_totals.sum,
            preceding_totals.sum,
            slice_totals.sum,
        ),
        max=F.greatest(preceding_totals.max, slice_totals.max),
        min=F.least(preceding_totals.min, slice_totals.min),
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col("_for_key")),
        F.col("_slice").eqNullSafe(F.col("_for_slice")),
    ]
    # Safe to broadcast: the offsets have at most about six rows per shuffle partition.
    joined_df = _with_window_totals(df, [key, "_slice"], spec).join(
        F.broadcast(offsets), join_conditions, "left"
    )
    return _with_output_columns(joined_df, spec, totals).drop(
        "_slice", "_for_key", "_for_slice"
    )

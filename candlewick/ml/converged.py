"""Elastic-net regressions on a few numeric features, fitted exactly in one pass over the data.

A fitted model is a row with an ``intercept`` and a ``<feature>_slope`` per feature, so it can be
stored, loaded and joined like any other table.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from candlewick.ml.design import Design
from candlewick.ml.solver import ElasticNet, Moments
from candlewick.operators.filters import drop_null_rows


def compute_moments(df: DataFrame, design: Design, *keys: str | Column) -> DataFrame:
    """Compute the ``row_count``, ``means`` and flattened ``covariances`` of the variables per key.

    The variables must not contain nulls. A constant variable's covariances are set to exactly 0,
    since merging partial aggregates can leave rounding error that standardisation would amplify.
    """
    columns = design.variables

    def covariance_sql(x: str, y: str) -> str:
        x, y = sorted((x, y))
        return (
            f"if(min({x}) < max({x}) AND min({y}) < max({y}), covar_pop({x}, {y}), 0D)"
        )

    means = ", ".join(
        f"if(min({x}) < max({x}), avg({x}), coalesce(min({x}), 0D))" for x in columns
    )
    covariances = ", ".join(covariance_sql(x, y) for x in columns for y in columns)
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.expr(f"array({means}) AS means"),
        F.expr(f"array({covariances}) AS covariances"),
    )


def slope_columns(design: Design) -> list[str]:
    return [f"{name}_slope" for name in design.numbers]


def _solve_groups(
    moments_df: DataFrame, design: Design, params: ElasticNet
) -> DataFrame:
    result_cols = ["objective", "rmse", "intercept", *slope_columns(design)]
    passthrough_schema = moments_df.drop("means", "covariances").schema

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            moments = Moments.of(batch)
            models = moments.fit(params)
            rmse = np.sqrt(moments.mean_squared_error(models))
            values = (
                moments.objective(models, params),
                rmse,
                models.intercept,
                *models.slopes.T,
            )
            results = {
                n: np.where(moments.count > 0, v, np.nan)
                for n, v in zip(result_cols, values)
            }
            yield batch[passthrough_schema.names].assign(**results)

    result_fields = [StructField(name, DoubleType()) for name in result_cols]
    return moments_df.mapInPandas(
        solve, StructType([*passthrough_schema, *result_fields])
    )


def fit_converged(df: DataFrame, design: Design, params: ElasticNet) -> DataFrame:
    """Fit one model on all complete rows. If there are none, coefficients and metrics are null."""
    return _solve_groups(
        compute_moments(drop_null_rows(df, design.variables), design), design, params
    )


def fit_per_group(
    df: DataFrame, design: Design, params: ElasticNet, key: str
) -> DataFrame:
    """Fit a separate model for each non-null ``key`` with a non-constant label.

    Only moments are shuffled, so the size of a group does not matter.
    """
    moments_df = compute_moments(
        drop_null_rows(df, [key, *design.variables]), design, key
    )
    return _solve_groups(
        moments_df.where(F.element_at("covariances", -1) > 0), design, params
    )


def score(model_df: DataFrame, df: DataFrame, design: Design) -> DataFrame:
    """Add ``prediction`` using a one-row model. Return no rows if it had no training data."""
    model = model_df.first()
    if model.intercept is None:
        return df.limit(0).withColumn("prediction", F.lit(None).cast("double"))
    terms = (
        model[slope] * F.col(x)
        for slope, x in zip(slope_columns(design), design.numbers)
    )
    return df.withColumn("prediction", sum(terms, F.lit(model.intercept)))

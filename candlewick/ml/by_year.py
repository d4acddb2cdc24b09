"""Leave-one-year-out cross-validation and walk-forward forecasting.

Moments can be merged, so a single per-year aggregation serves every fold and hyperparameter
combination. The folds are then solved in one task, from one small row per year.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import periods
from candlewick.ml.converged import compute_moments
from candlewick.ml.design import Design
from candlewick.ml.solver import ElasticNet, Moments
from candlewick.operators.filters import drop_null_rows
from candlewick.sources.scratch import materialize

_FORECAST_DESIGN = Design("label", ("previous_return", "previous_week"))


def _apply_to_all_years(
    yearly_df: DataFrame, func: Callable[[pd.DataFrame], list[tuple]], schema: str
) -> DataFrame:
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if result := func(pd.DataFrame(list(batch["years"].iloc[0]))):
                yield pd.DataFrame(result)

    years = F.sort_array(F.collect_list(F.struct("*"))).alias("years")
    return yearly_df.agg(years).mapInPandas(apply, schema)


def tune_by_year(
    bars_df: DataFrame,
    design: Design,
    penalties: Sequence[float],
    l1_ratios: Sequence[float],
) -> DataFrame:
    """Grid-search hyperparameters by mean leave-one-year-out RMSE; ``is_best`` flags the lowest."""
    param_grid = [
        ElasticNet(*values) for values in product(sorted(penalties), sorted(l1_ratios))
    ]

    def cross_validate(yearly_pdf: pd.DataFrame, params: ElasticNet) -> float | None:
        if len(yearly_pdf) < 2:
            return None
        moments = Moments.of(yearly_pdf)
        fold_mses = [
            moments.pooled(holdout_mask).mean_squared_error(
                moments.pooled(~holdout_mask).fit(params)
            )
            for holdout_mask in np.eye(len(yearly_pdf), dtype=bool)
        ]
        return np.sqrt(fold_mses).mean()

    def run_grid_search(yearly_pdf: pd.DataFrame) -> list[tuple]:
        rmse = {params: cross_validate(yearly_pdf, params) for params in param_grid}
        best = min(param_grid, key=lambda params: rmse[params] or 0)
        return [
            (
                params.penalty,
                params.l1_share,
                len(yearly_pdf),
                rmse[params],
                params is best,
            )
            for params in param_grid
        ]

    return _apply_to_all_years(
        compute_moments(
            drop_null_rows(bars_df, ["date", *design.variables]), design, periods.year()
        ),
        run_grid_search,
        "penalty DOUBLE, l1_share DOUBLE, fold_count INT, validation_rmse DOUBLE, is_best BOOLEAN",
    )


def walk_forward_forecast(returns_df: DataFrame, penalty: float = 9.0) -> DataFrame:
    """Forecast each bar's return from its ticker's previous return and the mean of the last five.

    ``returns_df`` holds current bars that have a return. Each year is forecast by a ridge regression
    trained on earlier years, so the output excludes the first year and each ticker's first bar.
    Returns are mostly noise, so the ``penalty`` is strong and also shrinks the intercept toward 0.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    features_df = materialize(
        returns_df.select(
            "ticker", "date", periods.year(), F.col("daily_return").alias("label")
        )
        .withColumn("previous_return", F.lag("label").over(ticker_window))
        .withColumn(
            "previous_week", F.avg("label").over(ticker_window.rowsBetween(-5, -1))
        )
    )
    first_year = features_df.agg(F.min("year")).first()[0]
    valid_df = features_df.where(F.col("previous_return").isNotNull())

    def fit_expanding_windows(yearly_pdf: pd.DataFrame) -> list[tuple]:
        moments = Moments.of(yearly_pdf)
        yearly_coefs = (
            moments.pooled(np.arange(n)).fit_toward_zero(penalty)
            for n in range(1, len(yearly_pdf))
        )
        return [
            (year, coefs[0], coefs[1:])
            for year, coefs in zip(yearly_pdf["year"][1:], yearly_coefs)
        ]

    schema = "year INT, intercept DOUBLE, slopes ARRAY<DOUBLE>"
    models_df = _apply_to_all_years(
        compute_moments(valid_df, _FORECAST_DESIGN, "year"),
        fit_expanding_windows,
        schema,
    )
    terms = (
        F.col("slopes")[index] * F.col(x)
        for index, x in enumerate(_FORECAST_DESIGN.numbers)
    )
    prediction = F.coalesce(sum(terms, F.col("intercept")), F.lit(0.0))
    # The models table is small enough to broadcast: one row per year.
    return (
        valid_df.where(F.col("year") > first_year)
        .join(F.broadcast(models_df), "year", "left")
        .select("ticker", "date", "year", "label", prediction.alias("prediction"))
    )

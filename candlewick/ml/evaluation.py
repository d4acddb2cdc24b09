"""Residuals and regression metrics for any DataFrame with ``label`` and ``prediction`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import round_half_away, has_multiple_values


def with_rounded_prediction(predictions_df: DataFrame, decimals: int = 2) -> DataFrame:
    rounded = round_half_away(F.col("prediction"), decimals)
    return predictions_df.withColumn("prediction_round", rounded)


def with_residuals(predictions_df: DataFrame) -> DataFrame:
    """Add a ``residual`` column equal to ``label - prediction``."""
    return predictions_df.withColumn("residual", F.col("label") - F.col("prediction"))


def compute_regression_metrics(predictions_df: DataFrame, *keys: str) -> DataFrame:
    """Compute row count, RMSE and R², overall or per key. R² is null if the label is constant."""
    # Rescale values that would overflow when squared.
    needs_scaling = F.max(F.greatest(F.abs("label"), F.abs("residual"))) > 1e140

    def build_metrics(scale: float) -> tuple[Column, Column]:
        residual = F.col("residual") / scale
        mse = F.avg(residual * residual)
        unexplained_ratio = F.try_divide(mse, F.var_pop(F.col("label") / scale))
        return F.sqrt(mse) * scale, F.when(
            has_multiple_values("label"), 1 - unexplained_ratio
        )

    rmse, r2 = (
        F.when(needs_scaling, a).otherwise(b)
        for a, b in zip(build_metrics(1e170), build_metrics(1.0))
    )
    return (
        with_residuals(predictions_df)
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), rmse.alias("rmse"), r2.alias("r2"))
    )


def summarise_residuals(predictions_df: DataFrame, *keys: str) -> DataFrame:
    """Compute row count, mean residual, RMSE and maximum absolute residual per key."""
    residual = F.col("residual")
    return (
        with_residuals(predictions_df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.avg(residual).alias("average_residual"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
            F.max(F.abs(residual)).alias("max_abs_residual"),
        )
    )

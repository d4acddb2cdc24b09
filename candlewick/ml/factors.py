"""Common factors in stock returns, extracted by principal component analysis (PCA) over dates.

With a row per ticker and a column per date, the Gram matrix is dates by dates regardless of the
number of tickers. It is aggregated across tasks, and only that matrix is decomposed on the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import has_multiple_values
from candlewick.sources.scratch import materialize

# Eigenvalues below this fraction of the largest are treated as rounding noise.
_TOLERANCE = 1e-10


class FactorModel(NamedTuple):
    """Each factor's ``score`` by date and ``exposure`` by ticker."""

    scores: DataFrame
    exposures: DataFrame


def _standardise_returns(returns_df: DataFrame, min_days: int) -> DataFrame:
    """Return one row per ticker with its ``days`` since the Unix epoch and its return z-scores."""
    series_df = returns_df.groupBy("ticker").agg(
        F.collect_list(
            F.struct(F.unix_date("date").alias("day"), "daily_return")
        ).alias("bars"),
        F.avg("daily_return").alias("mean"),
        F.when(has_multiple_values("daily_return"), F.stddev_pop("daily_return")).alias(
            "spread"
        ),
    )
    z_scores = F.transform(
        "bars.daily_return", lambda x: (x - F.col("mean")) / F.col("spread")
    )
    is_valid = (
        (F.size("bars") >= min_days)
        & (F.col("spread") > 0)
        & (F.col("spread") < float("inf"))
    )
    return series_df.filter(is_valid).select(
        "ticker", F.expr("bars.day AS days"), z_scores.alias("scores")
    )


def _compute_gram_matrix(series_df: DataFrame, days: np.ndarray) -> np.ndarray:
    """Compute the dot product of the tickers' z-scores for each pair of days."""
    n_days = len(days)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_days, n_days))
        for batch in batches:
            block = np.zeros((len(batch), n_days))
            row_indices = np.repeat(
                np.arange(len(batch)), batch["days"].value_lengths()
            )
            block[row_indices, np.searchsorted(days, batch["days"].flatten())] = batch[
                "scores"
            ].flatten()
            gram += block.T @ block
        yield pa.record_batch({"row": np.arange(n_days), "sums": list(gram)})

    def sum_partials(partials: pa.Table) -> pa.Table:
        return pa.table(
            {"row": partials["row"][:1], "sums": [partials["sums"].to_numpy().sum()]}
        )

    schema = "row long, sums array<double>"
    partials_df = series_df.select("days", "scores").mapInArrow(
        compute_partial_gram, schema
    )
    gram_table = (
        partials_df.groupBy("row")
        .applyInArrow(sum_partials, schema)
        .toArrow()
        .sort_by("row")
    )
    return (
        gram_table["sums"].combine_chunks().flatten().to_numpy().reshape(n_days, n_days)
    )


def extract_return_factors(
    returns_df: DataFrame, n_factors: int = 3, min_days: int = 20
) -> FactorModel:
    """Extract up to ``n_factors`` leading principal components and each ticker's exposure to them.

    ``returns_df`` holds current bars that have a return. A ticker needs at least ``min_days``
    returns with non-zero variance, and its missing days are imputed with its mean. Each factor's
    sign is chosen so that its largest-magnitude score is positive.
    """
    spark = returns_df.sparkSession
    series_df = materialize(_standardise_returns(returns_df, min_days))
    days = np.sort(
        series_df.select(F.explode("days")).distinct().toArrow()[0].to_numpy()
    )
    gram = _compute_gram_matrix(series_df, days)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigenvalues > _TOLERANCE * eigenvalues.max(initial=0))[
        ::-1
    ][:n_factors]
    factors = [
        vector * np.sign(vector[abs(vector).argmax()])
        for vector in eigenvectors.T[top_indices]
    ]
    scores_df = spark.createDataFrame(
        pa.table(
            {
                "factor": np.repeat(
                    np.arange(len(factors), dtype=np.int32) + 1, len(days)
                ),
                "date": pa.array(np.tile(days, len(factors)), pa.date32()),
                "score": np.ravel(factors),
                "explained_share": np.repeat(eigenvalues[top_indices], len(days))
                / gram.trace(),
            }
        )
    )
    exploded_df = series_df.select("ticker", F.inline(F.arrays_zip("days", "scores")))
    # The scores table is small enough to broadcast: one row per factor and day.
    exposures_df = (
        exploded_df.join(F.broadcast(scores_df), F.col("days") == F.unix_date("date"))
        .groupBy("ticker", "factor")
        .agg(F.sum(F.col("scores") * F.col("score")).alias("exposure"))
    )
    return FactorModel(scores_df, exposures_df)

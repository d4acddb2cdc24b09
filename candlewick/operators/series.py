"""Per-ticker time series metrics.

These functions expect current bars: one row per ticker and date. Each ticker's window partition
is therefore bounded by the calendar and does not grow with the number of reported bars.
"""

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.functions import periods
from candlewick.functions.arithmetic import (
    decimal_sum,
    percent_change,
    has_multiple_values,
    whole_sum,
)
from candlewick.functions.statistics import stats
from candlewick.operators.prices import latest_per_key
from candlewick.operators.returns import with_daily_return

TRADING_DAYS_PER_YEAR = 252


def _ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date")


def _cumulative_window() -> WindowSpec:
    return _ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def volatility_by_year(returns: DataFrame) -> DataFrame:
    """Compute the annualised sample standard deviation of returns per year and ticker."""
    stddev = F.stddev_samp("daily_return") * has_multiple_values("daily_return").cast(
        "int"
    )
    volatility = stddev * math.sqrt(TRADING_DAYS_PER_YEAR)
    return returns.groupBy(periods.year(), "ticker").agg(
        F.count("daily_return").alias("day_count"),
        *stats("daily_return", "average"),
        volatility.alias("annual_volatility"),
    )


def monthly_bars(returns: DataFrame) -> DataFrame:
    """Resample to one bar per ticker and calendar month, with summed and compounded returns."""
    growth = F.product(1 + F.col("daily_return") / 100)
    return returns.groupBy("ticker", periods.month_start()).agg(
        F.count("*").alias("day_count"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        whole_sum("volume").alias("volume"),
        *stats("daily_return", "sum"),
        (100 * (growth - 1)).alias("compounded_return"),
    )


def moving_averages(
    bars: DataFrame, lengths: Sequence[int] = (20, 50), span: int = 20
) -> DataFrame:
    """Compute simple (SMA) and exponential (EMA) moving averages of the close.

    There is one SMA for each of ``lengths``, null until its window is full. The EMA,
    ``smoothed_close``, starts at the first close and uses the smoothing factor ``2 / (span + 1)``.
    """
    row_number = F.row_number().over(_ticker_date_window())
    sma_cols = (
        F.when(
            row_number >= length,
            F.avg("close").over(_ticker_date_window().rowsBetween(1 - length, 0)),
        ).alias(f"average_close_{length}")
        for length in lengths
    )
    sorted_df = (
        bars.where(F.col("close").isNotNull())
        .repartition("ticker")
        .select("ticker", "date", "close", *sma_cols)
        .sortWithinPartitions("ticker", "date")
    )

    # The EMA is recursive, so it cannot be expressed as a window function.
    def add_ema(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ema_state = []
        for batch in batches:
            closes = pd.concat([*ema_state, batch[["ticker", "close"]]])
            by_ticker = closes.groupby("ticker", dropna=False)["close"]
            ema = by_ticker.ewm(span=span, adjust=False).mean().droplevel("ticker")
            batch = batch.assign(smoothed_close=ema)
            last_row = batch.iloc[-1]
            ema_state = [
                pd.DataFrame(
                    {"ticker": last_row.ticker, "close": last_row.smoothed_close}, [-1]
                )
            ]
            yield batch

    return sorted_df.mapInPandas(
        add_ema, f"{sorted_df.schema.toDDL()}, smoothed_close double"
    )


def max_drawdown(returns: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown in cumulative return, with an initial peak of 0."""
    cumulative_df = returns.withColumn(
        "total", F.sum("daily_return").over(_cumulative_window())
    ).withColumn(
        "peak", F.greatest(F.max("total").over(_cumulative_window()), F.lit(0.0))
    )
    return cumulative_df.groupBy("ticker").agg(
        F.count("*").alias("day_count"),
        F.max_by("total", "date").alias("final_return"),
        F.max("peak").alias("peak_return"),
        F.max(F.col("peak") - F.col("total")).alias("max_drawdown"),
    )


def volume_spikes(
    bars: DataFrame, lookback: int = 20, multiplier: int = 3
) -> DataFrame:
    """Find bars whose volume exceeds ``multiplier`` times the mean of the prior ``lookback`` bars.

    Bars with a null or negative volume are ignored. The comparison uses exact decimal arithmetic.
    """
    volume = F.col("volume")
    cumulative_volume = F.col("total")
    lookback_volume = F.col("recent")
    preceding_total = cumulative_volume - volume
    baseline = lookback_volume.cast("double") / lookback
    spikes = (
        with_daily_return(bars.where(volume >= 0))
        .withColumn("total", decimal_sum("volume").over(_cumulative_window()))
        .withColumn(
            "recent",
            preceding_total
            - F.lag(preceding_total, lookback).over(_ticker_date_window()),
        )
        .where(
            (lookback_volume > 0)
            & (volume.cast("decimal(20, 0)") * lookback > lookback_volume * multiplier)
        )
    )
    return spikes.select(
        "ticker",
        "date",
        "volume",
        baseline.alias("baseline_volume"),
        F.try_divide(volume, baseline).alias("volume_ratio"),
        "daily_return",
    )


def effective_splits(split_notices: DataFrame) -> DataFrame:
    """Return the price ``ratio`` of the latest valid split notice per ticker and date."""
    valid_df = split_notices.where(
        (F.col("new_shares") > 0) & (F.col("old_shares") > 0)
    ).select(
        "split_id",
        "ticker",
        F.col("effective_date").alias("date"),
        F.try_divide("old_shares", "new_shares").alias("ratio"),
    )
    return latest_per_key(
        valid_df.dropna(), ["ticker", "date"], ["split_id"], ["ratio"]
    )


def split_adjusted_returns(bars: DataFrame, split_notices: DataFrame) -> DataFrame:
    """Compute split-adjusted closes, volumes and close-to-close returns.

    ``factor`` is the product of the ratios of the ticker's later splits. Splits and bars are
    unioned and windowed in descending date order, which avoids a range join.
    """
    valid_bars = bars.where(F.col("close") > 0).select(
        "ticker", "date", "close", "volume"
    )
    timeline = valid_bars.unionByName(
        effective_splits(split_notices), allowMissingColumns=True
    )
    # A split sorts after the bar on its effective date, as that bar has the post-split price.
    date_desc_window = Window.partitionBy("ticker").orderBy(
        F.desc("date"), F.asc_nulls_first("ratio")
    )
    adjustment_factor = F.product("ratio").over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    adjusted_close = F.col("adjusted_close")
    return (
        timeline.withColumn("factor", F.coalesce(adjustment_factor, F.lit(1.0)))
        .where(F.col("ratio").isNull())
        .withColumn("adjusted_close", F.col("close") * F.col("factor"))
        .select(
            "ticker",
            "date",
            "factor",
            adjusted_close,
            F.try_divide("volume", "factor").alias("adjusted_volume"),
            percent_change(
                F.lead(adjusted_close).over(date_desc_window), adjusted_close
            ).alias("close_return"),
        )
    )


def _prime_factors(number: int) -> Iterator[int]:
    for factor in range(2, number + 1):
        while number % factor == 0:
            number //= factor
            yield factor


def rolling_value_at_risk(
    returns: DataFrame, lookback: int = 250, tail_size: int = 3
) -> DataFrame:
    """Compute historical value at risk (VaR) from each ticker's previous ``lookback`` returns.

    VaR is the ``tail_size``-th largest loss, and expected shortfall is the mean of the
    ``tail_size`` largest losses. Both are null until the window is full. The tail of a long window
    is merged from the tails of a few shorter ones, so no row ever holds or sorts its whole window.
    """
    initial_tail = F.array(F.lag("daily_return").over(_ticker_date_window()))
    has_full_window = F.row_number().over(_ticker_date_window()) > lookback
    df = returns.select(
        "ticker",
        "date",
        "daily_return",
        initial_tail.alias("worst"),
        has_full_window.alias("complete"),
    )
    window_size = 1
    for factor in _prime_factors(lookback):
        lagged_tails = (
            F.lag("worst", window_size * n).over(_ticker_date_window())
            for n in range(1, factor)
        )
        df = df.withColumn(
            "worst",
            F.slice(F.sort_array(F.concat("worst", *lagged_tails)), 1, tail_size),
        )
        window_size *= factor
    tail_returns = [
        F.when(F.col("complete"), F.get("worst", index)) for index in range(tail_size)
    ]
    return df.select(
        "ticker",
        "date",
        "daily_return",
        (0 - tail_returns[-1]).alias("value_at_risk"),
        (0 - sum(tail_returns) / tail_size).alias("expected_shortfall"),
        (F.col("daily_return") < tail_returns[-1]).alias("is_breach"),
    )

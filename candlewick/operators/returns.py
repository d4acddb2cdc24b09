"""Daily returns, their running statistics, rankings and calendar reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import periods
from candlewick.functions.arithmetic import percent_change, round_half_away
from candlewick.functions.statistics import stats
from candlewick.operators.filters import filter_ticker, null_safe_isin
from candlewick.operators.running import RunningWindowSpec, with_running_totals
from candlewick.schema import HISTORY_COLUMNS, HISTORY_INPUTS, TIE_BREAKERS

DEFAULT_TICKER_SUBSTRING = "GOOG"

RANKED_RETURN_SPEC = RunningWindowSpec(
    value="daily_return",
    largest_first="daily_return",
    order=("date", "bar_id"),
    figures=lambda totals: {
        "average_daily_return": F.try_divide(totals.sum, totals.count),
        "max_daily_return": totals.max,
        "min_daily_return": totals.min,
    },
)

CUMULATIVE_RETURN_SPEC = RunningWindowSpec(
    value="daily_return",
    order=("date", "bar_id"),
    figures=lambda totals: {"cumulative_return": totals.sum},
)


def with_daily_return(prices: DataFrame) -> DataFrame:
    """Add ``daily_return``: the percent change from open to close on the same day."""
    return prices.withColumn(
        "daily_return", percent_change(F.col("open"), F.col("close"))
    )


def daily_returns(prices: DataFrame, decimals: int = 2) -> DataFrame:
    """Add ``daily_return`` and ``percentage_rounded``, which rounds it half away from zero."""
    rounded_return = round_half_away(F.col("daily_return"), decimals)
    return with_daily_return(prices).withColumn("percentage_rounded", rounded_return)


def ranked_return_stats(returns: DataFrame) -> DataFrame:
    """Add each ticker's running mean, maximum and minimum return, ordered by descending return.

    At rank k, the mean therefore covers the top k returns, the maximum is the ticker's highest
    return, and the minimum is the current row's return.
    """
    return with_running_totals(returns, "ticker", RANKED_RETURN_SPEC)


def cumulative_returns(returns: DataFrame) -> DataFrame:
    """Add ``cumulative_return``: the uncompounded running sum of each ticker's returns."""
    return with_running_totals(returns, "ticker", CUMULATIVE_RETURN_SPEC)


def return_history(returns: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Build the history for downstream jobs: bars with ranked statistics and cumulative returns.

    ``bucket`` is an expression derived from the ticker that partitions rows for a bucketed table.
    """
    bars = returns.select(*HISTORY_INPUTS, "daily_return")
    history = with_running_totals(
        bars, "ticker", RANKED_RETURN_SPEC, CUMULATIVE_RETURN_SPEC, bucket=bucket
    )
    return history.select(*HISTORY_COLUMNS)


def highest_returns(returns: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` bars with the highest daily return across all tickers."""
    columns = (
        "bar_id",
        "date",
        "open",
        "close",
        "daily_return",
        "percentage_rounded",
        "volume",
    )
    sort_order = F.desc_nulls_last("daily_return"), *TIE_BREAKERS
    return returns.select(*columns, "ticker").orderBy(*sort_order).limit(n)


def lowest_returns(returns: DataFrame, n: int = 1) -> DataFrame:
    """Return the ``n`` bars with the lowest daily return across all tickers; nulls sort last."""
    sort_order = F.asc_nulls_last("daily_return"), *TIE_BREAKERS
    return (
        returns.select("bar_id", "date", "daily_return", "ticker")
        .orderBy(*sort_order)
        .limit(n)
    )


def latest_rows(bars: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recent rows of a price or history table."""
    return bars.orderBy(F.desc_nulls_last("date"), "ticker", "bar_id").limit(n)


def latest_history_rows(returns: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recent history rows, computing history only for their tickers."""
    tickers = [
        bar.ticker for bar in latest_rows(returns.select(*TIE_BREAKERS), n).collect()
    ]
    return latest_rows(
        return_history(returns.filter(null_safe_isin("ticker", tickers))), n
    )


def lowest_cumulative_returns(
    history: DataFrame, substring: str = DEFAULT_TICKER_SUBSTRING, n: int = 5
) -> DataFrame:
    """Return the bottom ``n`` rows by cumulative return among tickers containing ``substring``."""
    sort_order = F.asc_nulls_last("cumulative_return"), *TIE_BREAKERS
    return filter_ticker(history, substring).orderBy(*sort_order).limit(n)


def return_stats() -> list[Column]:
    """Build the average, max, min and sum aggregates shared by the return reports."""
    return stats("daily_return", "average", "max", "min", "sum")


def market_returns_by_day(returns: DataFrame) -> DataFrame:
    """Compute unweighted return statistics per date, sorted by descending average return."""
    report = returns.groupBy("date").agg(*return_stats())
    return report.orderBy(F.desc_nulls_last("average_daily_return"), "date")


def _aggregate_by_period_and_ticker(returns: DataFrame, period: Column) -> DataFrame:
    report = returns.groupBy(period, "ticker").agg(*return_stats())
    return report.orderBy(
        report.columns[0], F.desc_nulls_last("average_daily_return"), "ticker"
    )


def returns_by_year(returns: DataFrame) -> DataFrame:
    """Compute return statistics per year and ticker, sorted by year, then descending average."""
    return _aggregate_by_period_and_ticker(returns, periods.year())


def returns_by_quarter(returns: DataFrame) -> DataFrame:
    """Compute return statistics per quarter of the year and ticker, across all years."""
    return _aggregate_by_period_and_ticker(returns, periods.quarter())


def returns_by_ticker(returns: DataFrame) -> DataFrame:
    """Compute all-time return statistics and mean prices per ticker, highest max return first."""
    report = returns.groupBy("ticker").agg(
        *stats("daily_return", "average", "max", "min"),
        *stats("open", "average"),
        *stats("close", "average"),
    )
    return report.orderBy(F.desc_nulls_last("max_daily_return"), "ticker")

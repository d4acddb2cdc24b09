"""Queries for typed prices, daily returns and return history, plus derived reports and exports."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import filters, pivot, profile, returns
from candlewick.operators.prices import parse_history, parse_prices
from candlewick.plans import exports
from candlewick.queries import inputs
from candlewick.schema import BAR_COLUMNS, PRICE_FIELDS, RETURN_COLUMNS, RETURN_METRICS
from candlewick.sources import files
from candlewick.sources.scratch import scratch_folder

_SERIES_COLUMNS = ("bar_id", "ticker", "date", "daily_return")


def _tracked_ticker_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tracked tickers' bars, filtering before parsing to allow Parquet predicate pushdown."""
    raw_bars = inputs.raw_bars(spark, data_dir)
    return parse_prices(
        filters.filter_ticker(raw_bars, inputs.TRACKED_TICKER_SUBSTRING)
    )


def typed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw bars' strings into dates and numbers; invalid values become null."""
    return inputs.prices(spark, data_dir).select(*BAR_COLUMNS)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's open-to-close percentage return, plus a copy rounded to two decimals."""
    return inputs.returns(spark, data_dir).select(*RETURN_COLUMNS)


def filter_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose ticker contains ``TRACKED_TICKER_SUBSTRING``."""
    return _tracked_ticker_prices(spark, data_dir).select(*BAR_COLUMNS)


def ranked_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running return statistics per ticker, ordered by daily return descending."""
    return returns.ranked_return_stats(
        inputs.returns(spark, data_dir).select(*_SERIES_COLUMNS)
    )


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative sum of daily returns per ticker, ordered by date."""
    return returns.cumulative_returns(
        inputs.returns(spark, data_dir).select(*_SERIES_COLUMNS)
    )


def return_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its daily return, ranked running statistics and cumulative return."""
    return inputs.history(spark, data_dir)


def highest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bars by daily return across all tickers."""
    return returns.highest_returns(inputs.returns(spark, data_dir))


def lowest_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar with the lowest daily return across all tickers."""
    return returns.lowest_returns(inputs.returns(spark, data_dir))


def latest_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows of the return history."""
    return returns.latest_history_rows(inputs.returns(spark, data_dir))


def latest_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent typed bars."""
    return returns.latest_rows(typed_prices(spark, data_dir))


def lowest_cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rows with the lowest cumulative return among the tracked tickers."""
    history = returns.return_history(
        returns.daily_returns(_tracked_ticker_prices(spark, data_dir))
    )
    return returns.lowest_cumulative_returns(history, inputs.TRACKED_TICKER_SUBSTRING)


def market_returns_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, max, min and sum of returns across all bars per trading day."""
    return returns.market_returns_by_day(inputs.returns(spark, data_dir))


def returns_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return statistics per year and ticker."""
    return returns.returns_by_year(inputs.returns(spark, data_dir))


def returns_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return statistics per quarter of the year and ticker."""
    return returns.returns_by_quarter(inputs.returns(spark, data_dir))


def returns_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time return statistics and mean prices per ticker."""
    return returns.returns_by_ticker(inputs.returns(spark, data_dir))


def yearly_ticker_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per year, with six metric columns for each ticker on the watchlist."""
    return pivot.yearly_ticker_pivot(inputs.returns(spark, data_dir), inputs.WATCHLIST)


def yearly_pivot_all_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per year, with six metric columns for each ticker in the data."""
    return pivot.yearly_ticker_pivot(inputs.returns(spark, data_dir))


def yearly_ticker_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six pivot metrics in long format, with one row per year and ticker."""
    return pivot.yearly_ticker_measures(inputs.returns(spark, data_dir))


def profile_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the raw bars."""
    return profile.profile_text(inputs.raw_bars(spark, data_dir), PRICE_FIELDS)


def profile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the typed prices and returns, with approximate quartiles."""
    return profile.profile(inputs.returns(spark, data_dir), RETURN_METRICS)


def profile_returns_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the typed prices and returns, with exact quartiles."""
    return profile.profile(inputs.returns(spark, data_dir), RETURN_METRICS, exact=True)


def market_days_parquet_export(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Export the daily market report as Parquet and read it back."""
    path = f"{scratch_folder(spark, 'export')}/market_days"
    return exports.export_parquet(
        market_returns_by_day(spark, data_dir), path, single_file
    )


def market_days_json_export(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Export the daily market report as JSON Lines and read it back."""
    path = f"{scratch_folder(spark, 'export')}/market_days"
    return exports.export_json(
        market_returns_by_day(spark, data_dir), path, single_file
    )


def history_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the return history as CSV with a header, then read it back and parse it."""
    path = f"{scratch_folder(spark, 'export')}/return_history"
    files.write_csv(inputs.history(spark, data_dir), path)
    return parse_history(files.read_history(spark, path))

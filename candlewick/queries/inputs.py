"""Read the raw tables and prepare the input DataFrames shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.filters import drop_null_rows
from candlewick.operators.prices import current_bars, parse_prices
from candlewick.operators.returns import (
    daily_returns,
    return_history,
    with_daily_return,
)
from candlewick.sources.tables import read_table

# The tickers that get their own pivot columns, and the substring that selects tracked tickers.
WATCHLIST = ("KELMQ", "NUVIQ", "TARQO", "VEXQO", "ZORVA")
TRACKED_TICKER_SUBSTRING = "ZORVA"


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "companies")


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw bars into typed columns, without deduplicating."""
    return parse_prices(raw_bars(spark, data_dir))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_returns(prices(spark, data_dir))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_history(returns(spark, data_dir))


def read_current_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the current bar for each ticker and date, with the given columns."""
    return current_bars(prices(spark, data_dir), columns)


def current_returns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the current bars that have a non-null daily return."""
    bars = read_current_bars(spark, data_dir, "open", "close", *columns)
    return drop_null_rows(with_daily_return(bars), ["daily_return"])

"""The returns job: read a price CSV and write reports, market-day exports and return history."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import pivot, profile, returns
from candlewick.operators.filters import filter_ticker
from candlewick.operators.prices import parse_prices
from candlewick.plans import exports
from candlewick.plans.parallel import run_together
from candlewick.schema import BAR_COLUMNS, PRICE_FIELDS, RETURN_METRICS
from candlewick.sources import files
from candlewick.sources.scratch import materialize, scratch_scope

HISTORY = "return_history"
MARKET_DAYS_PARQUET = "market_days_parquet_export"
MARKET_DAYS_JSON = "market_days_json_export"


@scratch_scope()
def run_returns_job(
    spark: SparkSession,
    prices_path: str,
    output: str,
    watchlist: Sequence[str] | None = None,
    ticker_text: str = returns.DEFAULT_TICKER_SUBSTRING,
    multiline: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Overwrite all outputs under ``output`` and return the history as read back from its CSV.

    ``watchlist`` lists the tickers for the yearly pivot; if omitted, they come from the data.
    ``ticker_text`` is the substring that selects tickers for the lowest cumulative returns report.
    ``compress`` gzips the history files.
    """
    raw_bars = files.read_prices(spark, prices_path, multiline).select(*BAR_COLUMNS)
    bars = returns.daily_returns(materialize(parse_prices(raw_bars)))

    def export_return_history() -> DataFrame:
        history = returns.return_history(bars)
        exported = exports.export_history(history, f"{output}/{HISTORY}", compress)
        exports.require_same_count(bars, exported, HISTORY)
        return exported

    def compute_lowest_cumulative_returns() -> DataFrame:
        tracked_history = returns.return_history(filter_ticker(bars, ticker_text))
        return returns.lowest_cumulative_returns(tracked_history, ticker_text)

    def export_market_days() -> None:
        # With one row per date, the output is small enough for a single file.
        market_days = returns.market_returns_by_day(bars)
        parquet_df = exports.export_parquet(
            market_days, f"{output}/{MARKET_DAYS_PARQUET}", single_file=True
        )
        json_df = exports.export_json(
            parquet_df, f"{output}/{MARKET_DAYS_JSON}", single_file=True
        )
        exports.require_same_count(parquet_df, json_df, MARKET_DAYS_JSON)

    reports = {
        "profile_raw_prices": partial(profile.profile_text, raw_bars, PRICE_FIELDS),
        "profile_returns": partial(profile.profile, bars, RETURN_METRICS),
        "highest_returns": partial(returns.highest_returns, bars),
        "lowest_return": partial(returns.lowest_returns, bars),
        "latest_history_rows": partial(returns.latest_history_rows, bars),
        "lowest_cumulative_returns": compute_lowest_cumulative_returns,
        "returns_by_year": partial(returns.returns_by_year, bars),
        "returns_by_quarter": partial(returns.returns_by_quarter, bars),
        "returns_by_ticker": partial(returns.returns_by_ticker, bars),
        "yearly_ticker_pivot": partial(pivot.yearly_ticker_pivot, bars, watchlist),
    }
    writers = exports.report_writers(reports, output)
    return run_together(spark, export_return_history, export_market_days, *writers)[0]

"""Risk, trend and market-wide metrics."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.ml import factors, peers
from candlewick.operators import indices, market, series, trades
from candlewick.operators.returns import with_daily_return
from candlewick.plans.backtest import run_momentum_backtest
from candlewick.queries import inputs
from candlewick.sources import files
from candlewick.sources.scratch import scratch_folder, scratch_scope
from candlewick.sources.tables import read_table


def best_and_worst_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day's best and worst performing stock, with the mean market return."""
    return market.best_and_worst_by_day(inputs.returns(spark, data_dir))


def average_turnover_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stocks by average turnover (close times volume)."""
    bars = inputs.read_current_bars(spark, data_dir, "close", "volume")
    return market.average_turnover_ranking(bars, inputs.companies(spark, data_dir))


def volatility_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's annualised volatility per year."""
    return series.volatility_by_year(inputs.current_returns(spark, data_dir))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly bars with summed and compounded daily returns."""
    return series.monthly_bars(
        inputs.current_returns(spark, data_dir, "high", "low", "volume")
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar, 50-bar and exponential moving averages of each stock's close."""
    return series.moving_averages(inputs.read_current_bars(spark, data_dir, "close"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each stock's cumulative return."""
    return series.max_drawdown(inputs.current_returns(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta against the market return."""
    return market.market_beta(inputs.current_returns(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a stock's volume exceeded three times its trailing average."""
    return series.volume_spikes(
        inputs.read_current_bars(spark, data_dir, "open", "close", "volume")
    )


def sector_returns_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean return, total volume and turnover per sector and calendar month."""
    returns = with_daily_return(
        inputs.read_current_bars(spark, data_dir, "open", "close", "volume")
    )
    return market.sector_returns_by_month(returns, inputs.companies(spark, data_dir))


def top_traded_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's return correlation with the top ten stocks by turnover."""
    return market.top_traded_correlations(
        inputs.current_returns(spark, data_dir, "volume")
    )


def split_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted closes and volumes, with close-to-close returns."""
    bars = inputs.read_current_bars(spark, data_dir, "close", "volume")
    return series.split_adjusted_returns(
        bars, read_table(spark, data_dir, "stock_splits")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each stock's returns."""
    return market.approx_return_quantiles(inputs.returns(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stocks traded per month, per year and overall."""
    return market.approx_active_tickers(inputs.prices(spark, data_dir))


def rolling_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily 99% value at risk from its past 250 returns and flag breaches."""
    return series.rolling_value_at_risk(inputs.current_returns(spark, data_dir))


def sector_price_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a split-adjusted, turnover-weighted price index per sector and for the market."""
    adjusted_returns = split_adjusted_returns(spark, data_dir)
    return indices.compute_sector_price_indices(
        adjusted_returns, inputs.companies(spark, data_dir)
    )


def split_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abnormal returns from ten trading days before a stock split to ten days after."""
    splits = read_table(spark, data_dir, "stock_splits")
    calendar = read_table(spark, data_dir, "market_calendar")
    return indices.split_event_study(
        split_adjusted_returns(spark, data_dir), splits, calendar
    )


def trades_against_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's price deviation from the last close known at trade time."""
    valid_trades = trades.clean_trades(read_table(spark, data_dir, "trades"))
    return trades.compare_to_last_close(valid_trades, inputs.prices(spark, data_dir))


def momentum_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest five momentum portfolios formed monthly from point-in-time returns."""
    raw_tables = (
        read_table(spark, data_dir, name) for name in ("price_bars", "bar_corrections")
    )
    return run_momentum_backtest(*raw_tables, scratch_folder(spark, "backtest"))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three return factors, write each stock's exposures and return the scores."""
    output = scratch_folder(spark, "factors")
    with scratch_scope():
        factor_model = factors.extract_return_factors(
            inputs.current_returns(spark, data_dir)
        )
        files.write_parquet(factor_model.exposures, f"{output}/exposures")
    return factor_model.scores


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into five peer groups by return, volatility and turnover."""
    bars = inputs.read_current_bars(spark, data_dir, "open", "close", "volume")
    return peers.cluster_tickers(peers.compute_ticker_features(bars))

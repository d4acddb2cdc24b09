"""A monthly momentum backtest that forms portfolios from point-in-time data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import periods
from candlewick.functions.arithmetic import round_half_away
from candlewick.operators import versions
from candlewick.operators.returns import with_daily_return
from candlewick.operators.running import RunningWindowSpec, with_running_totals
from candlewick.plans.exports import export_parquet
from candlewick.sources.scratch import materialize, scratch_scope


def _monthly_returns(bar_versions: DataFrame) -> DataFrame:
    bars = with_daily_return(
        versions.active_bars(versions.latest_versions(bar_versions))
    )
    return bars.groupBy("ticker", periods.month_start()).agg(
        F.count("daily_return").alias("days"), F.sum("daily_return").alias("total")
    )


def momentum_holdings(
    bar_versions: DataFrame, num_portfolios: int = 5, min_days: int = 10
) -> DataFrame:
    """Return monthly holdings with each ticker's ``portfolio``, ``signal`` and ``outcome``.

    The signal is the sum of the previous month's returns as of the start of the holding month,
    and requires at least ``min_days`` returns. Portfolio 1 has the lowest signals. The outcome is
    the sum of the holding month's returns after all corrections. A bar only affects the next
    month's signal, so a single pass with a per-row cutoff rebuilds every monthly snapshot.
    """
    month = F.col("month_start")
    month_end = periods.utc_midnight(F.add_months(periods.month_start(), 1))
    realized_returns = materialize(_monthly_returns(bar_versions))
    # Both broadcast DataFrames have only one row per month.
    signals = materialize(
        _monthly_returns(versions.versions_as_of(bar_versions, month_end))
        .filter(F.col("days") >= min_days)
        .select(
            F.add_months(month, 1).alias("month_start"),
            "ticker",
            F.expr("total AS signal"),
        )
        .join(F.broadcast(realized_returns.select(month).distinct()), "month_start")
        .withColumn("rounded", round_half_away(F.col("signal"), 6))
    )
    ticker_counts = F.broadcast(
        signals.groupBy(month).agg(F.count("*").alias("members"))
    )
    rank_spec = RunningWindowSpec(
        "rounded", ("rounded", "ticker"), lambda running: {"place": running.count - 1}
    )
    return (
        with_running_totals(signals, "month_start", rank_spec)
        .join(ticker_counts, "month_start")
        .join(realized_returns, ["ticker", "month_start"], "left")
        .select(
            month,
            "ticker",
            F.expr(f"int({num_portfolios} * place div members) + 1 AS portfolio"),
            "signal",
            F.coalesce("total", F.lit(0.0)).alias("outcome"),
        )
    )


@scratch_scope()
def run_momentum_backtest(
    raw_bars: DataFrame, raw_corrections: DataFrame, output: str
) -> DataFrame:
    """Overwrite ``holdings`` and ``portfolio_returns`` under ``output``, and return the latter."""
    bar_versions = versions.all_versions(raw_bars, raw_corrections)
    holdings = export_parquet(momentum_holdings(bar_versions), f"{output}/holdings")
    cumulative_window = Window.partitionBy("portfolio").orderBy("month_start")
    portfolio_returns = (
        holdings.groupBy("month_start", "portfolio")
        .agg(
            F.count("*").alias("ticker_count"),
            F.avg("signal").alias("average_signal"),
            F.avg("outcome").alias("portfolio_return"),
        )
        .withColumn(
            "cumulative_return", F.sum("portfolio_return").over(cumulative_window)
        )
    )
    return export_parquet(portfolio_returns, f"{output}/portfolio_returns")

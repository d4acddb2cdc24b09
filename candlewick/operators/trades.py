"""Aggregate trades into daily bars and compare trade prices with the last known close."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import periods
from candlewick.functions.arithmetic import percent_change, whole_sum
from candlewick.operators.filters import filter_without_pushdown
from candlewick.operators.returns import with_daily_return
from candlewick.operators.running import RunningWindowSpec, with_running_totals
from candlewick.sources.scratch import materialize


def clean_trades(trades: DataFrame) -> DataFrame:
    """Keep distinct trades with a valid ticker, time, price and shares; add the UTC ``date``."""
    price = F.col("price")
    valid_trades = trades.filter(
        (F.col("ticker") != "")
        & F.col("traded_at").isNotNull()
        & (price > 0)
        & (price < float("inf"))
        & (F.col("shares") > 0)
    )
    date = periods.utc_date("traded_at").alias("date")
    return valid_trades.select(
        "trade_id", "ticker", date, "traded_at", "price", "shares"
    ).distinct()


def bars_from_trades(valid_trades: DataFrame) -> DataFrame:
    """Aggregate ``clean_trades`` output into daily bars per ticker, with trade count and return."""
    trade_order = F.struct("traded_at", "trade_id")
    bars = valid_trades.groupBy("ticker", "date").agg(
        F.min_by("price", trade_order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", trade_order).alias("close"),
        whole_sum("shares").alias("volume"),
        F.count("*").alias("trade_count"),
    )
    return with_daily_return(bars)


def compare_to_last_close(valid_trades: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join ``clean_trades`` output to the last known close and compute the ``deviation``.

    A close is known once its day has ended and its bar is loaded; the latest such date is used.
    The join is a running maximum over the union of closes and trades for each ticker, so a trade
    never matches more than one bar. The added columns are null if no close is known.
    """
    day_end = periods.utc_midnight(F.date_add("date", 1))
    has_bar_key = F.col("ticker").isNotNull() & F.col("date").isNotNull()
    closes = filter_without_pushdown(prices, has_bar_key & (F.col("close") > 0)).select(
        "ticker",
        F.unix_micros(F.greatest("loaded_at", day_end)).alias("time"),
        F.struct("date", "loaded_at", "bar_id", "close").alias("bar"),
        F.col("bar_id").alias("closing_id"),
    )
    trades = valid_trades.select(
        "ticker", F.unix_micros("traded_at").alias("time"), "trade_id", "price"
    )
    timeline = materialize(closes.unionByName(trades, allowMissingColumns=True))
    last_close_spec = RunningWindowSpec(
        "bar", ("time", "trade_id", "closing_id"), lambda running: {"last": running.max}
    )
    return (
        with_running_totals(timeline, "ticker", last_close_spec)
        .filter(F.col("trade_id").isNotNull())
        .select(
            "trade_id",
            "ticker",
            "price",
            "last.bar_id",
            F.col("last.date").alias("close_date"),
            F.col("last.close").alias("last_close"),
            percent_change(F.col("last.close"), F.col("price")).alias("deviation"),
        )
    )

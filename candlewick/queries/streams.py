"""Queries that replay the raw tables through the streaming jobs.

Each query replays a full table as several batches in arrival order and returns the output table.
The stream stops after every batch and resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.queries import inputs
from candlewick.schema import BAR_KEY, OHLCV_COLUMNS
from candlewick.sources import files, landing
from candlewick.sources.scratch import scratch_folder
from candlewick.sources.stored_table import (
    UNPARTITIONED,
    Partitioning,
    StoredTable,
    by_date,
    by_ticker,
)
from candlewick.sources.tables import read_table
from candlewick.streaming import corrections, prices, trades
from candlewick.streaming.runner import StreamConfig, replay

BATCHES = 3


def _replay_into_table(
    df: DataFrame,
    arrival_column: str,
    start_query: Callable[[DataFrame, StoredTable, StreamConfig], StreamingQuery],
    partition_by: Partitioning = UNPARTITIONED,
) -> DataFrame:
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, "stream")
    input_dir = f"{scratch_dir}/inbox"
    config = StreamConfig(f"{scratch_dir}/checkpoint")
    table = StoredTable(spark, f"{scratch_dir}/table", partition_by)
    replay(
        landing.batches_by_arrival(df, arrival_column, BATCHES),
        deliver=lambda batch: files.append_parquet(batch, input_dir),
        start=lambda: start_query(
            spark.readStream.schema(df.schema).parquet(input_dir), table, config
        ),
    )
    return table.read()


def stream_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream price CSV files and append the typed bars and their returns to the output table."""
    scratch_dir = scratch_folder(spark, "stream")
    input_dir = f"{scratch_dir}/inbox"
    output_dir = f"{scratch_dir}/table"
    config = StreamConfig(f"{scratch_dir}/checkpoint")
    replay(
        landing.batches_by_arrival(
            inputs.raw_bars(spark, data_dir), "loaded_at", BATCHES
        ),
        deliver=lambda batch: landing.stage_prices(batch, input_dir),
        start=lambda: prices.append_daily_returns(
            prices.watch_price_files(spark, input_dir, multiline=True),
            output_dir,
            config,
        ),
    )
    return spark.read.parquet(output_dir)


def stream_market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily market report as bars arrive."""
    return _replay_into_table(
        inputs.raw_bars(spark, data_dir), "loaded_at", prices.maintain_market_days
    )


def stream_ticker_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each ticker's return statistics and latest close as bars arrive."""
    raw_bars = inputs.raw_bars(spark, data_dir)
    return _replay_into_table(
        raw_bars, "loaded_at", prices.maintain_ticker_totals, by_ticker()
    )


def stream_highest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top ten bars by daily return, with company descriptions."""
    companies = inputs.companies(spark, data_dir)

    def start_query(
        raw_bars: DataFrame, table: StoredTable, config: StreamConfig
    ) -> StreamingQuery:
        return prices.maintain_highest_returns(raw_bars, companies, table, config)

    return _replay_into_table(
        inputs.raw_bars(spark, data_dir), "loaded_at", start_query
    ).orderBy("place")


def stream_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the correction feed and return each corrected bar's latest state, including tombstones."""
    correction_feed = read_table(spark, data_dir, "bar_corrections")
    state = _replay_into_table(
        correction_feed, "issued_at", corrections.follow_corrections, by_date()
    )
    return state.select(*BAR_KEY, *OHLCV_COLUMNS, "correction_id", "is_deleted")


def stream_bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily bars as trades arrive."""
    trades_table = StoredTable(spark, scratch_folder(spark, "ledger"), by_date())

    def start_query(
        trade_stream: DataFrame, bars_table: StoredTable, config: StreamConfig
    ) -> StreamingQuery:
        return trades.maintain_bars(trade_stream, trades_table, bars_table, config)

    return _replay_into_table(
        read_table(spark, data_dir, "trades"), "received_at", start_query, by_date()
    )

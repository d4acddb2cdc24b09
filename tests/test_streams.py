"""Test exactly-once results when a stream fails just before or after committing a batch."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from candlewick.queries import inputs, streams_sql, upkeep_sql
from candlewick.sources import files
from candlewick.sources.stored_table import (
    UNPARTITIONED,
    StoredTable,
    by_date,
    by_ticker,
)
from candlewick.sources.tables import read_table
from candlewick.streaming import corrections, prices, trades
from candlewick.streaming.runner import StreamConfig, replay
from tests.support import assert_matches_sql, make_raw_bars, run_duckdb_query


def shuffled_batches(df):
    """Split rows into three out-of-order batches, spreading duplicates across batches."""
    batched = df.withColumn("batch", F.monotonically_increasing_id() % 3)
    return [
        batched.filter(F.col("batch") == batch_id).drop("batch")
        for batch_id in range(3)
    ]


def make_highest_returns_job(market):
    def job(stream, table, progress):
        companies = inputs.companies(table.spark, market)
        return prices.maintain_highest_returns(stream, companies, table, progress)

    return job


def bars_from_trades(stream, table, progress):
    ledger = StoredTable(table.spark, f"{table.path}-ledger", by_date())
    return trades.maintain_bars(stream, ledger, table, progress)


@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize(
    "name", ["days", "tickers", "highest", "corrections", "trades"]
)
def test_stream_recovers_from_checkpoint(
    spark, odd_market, tmp_path, monkeypatch, name, stored
):
    source, job, partition_by, sql = {
        "days": (
            "price_bars",
            prices.maintain_market_days,
            UNPARTITIONED,
            streams_sql.MARKET_DAYS_SQL,
        ),
        "tickers": (
            "price_bars",
            prices.maintain_ticker_totals,
            by_ticker(4),
            streams_sql.TICKER_TOTALS_SQL,
        ),
        "highest": (
            "price_bars",
            make_highest_returns_job(odd_market),
            UNPARTITIONED,
            streams_sql.PLACED_HIGHEST_RETURNS_SQL,
        ),
        "corrections": (
            "bar_corrections",
            corrections.follow_corrections,
            by_date(),
            streams_sql.CORRECTION_STATES_SQL,
        ),
        "trades": (
            "trades",
            bars_from_trades,
            by_date(),
            upkeep_sql.BARS_FROM_TRADES_SQL,
        ),
    }[name]
    source_df = read_table(spark, odd_market, source)
    input_dir = str(tmp_path / "inbox")
    table = StoredTable(spark, str(tmp_path / "table"), partition_by)
    first, second, third = shuffled_batches(source_df)
    original_commit = table._commit

    def write_batch(batch):
        files.append_parquet(batch, input_dir)

    def start_query():
        stream = spark.readStream.schema(source_df.schema).parquet(input_dir)
        return job(stream, table, StreamConfig(str(tmp_path / "checkpoint")))

    def fail_on_commit(*args):
        if stored:
            original_commit(*args)
        raise RuntimeError("stopped")

    replay([first], write_batch, start_query)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(table, "_commit", fail_on_commit)
        replay([second], write_batch, start_query)
    replay([third], write_batch, start_query)

    columns = [name for name, _ in run_duckdb_query(sql, odd_market)[0]]
    assert_matches_sql(table.read().select(*columns), sql, odd_market)

"""Streaming aggregation of trades into daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.trades import bars_from_trades, clean_trades
from candlewick.schema import BAR_KEY
from candlewick.sources.scratch import materialize
from candlewick.sources.stored_table import StoredTable
from candlewick.streaming.runner import StreamConfig


def maintain_bars(
    trades: DataFrame,
    trades_table: StoredTable,
    bars_table: StoredTable,
    progress: StreamConfig,
) -> StreamingQuery:
    """Maintain one bar per ticker and date, handling late and duplicate trades.

    Deduplicating without a time bound requires retaining every trade, which would outgrow a state
    store, so trades are stored in ``trades_table`` instead. Both tables should be partitioned by
    date so that a batch reads and rewrites only the dates it has trades for.
    """
    return progress.for_each_batch(
        trades, lambda df: record_trades(df, trades_table, bars_table)
    )


def record_trades(
    trades: DataFrame, trades_table: StoredTable, bars_table: StoredTable
) -> None:
    """Append new trades to ``trades_table`` and recompute every bar affected by the batch.

    ``trades_table`` is read once, for the affected bars only. Recomputing bars for duplicate trades
    as well recovers from a failure between the two writes.
    """
    incoming_trades = materialize(clean_trades(trades))
    affected_keys = incoming_trades.select(*BAR_KEY).distinct()
    existing_trades = materialize(
        trades_table.read_partitions_of(incoming_trades).join(
            affected_keys, [*BAR_KEY], "left_semi"
        )
    )
    new_trades = incoming_trades.join(existing_trades, "trade_id", "left_anti")
    trades_table.append(new_trades)
    bars_table.upsert(
        materialize(bars_from_trades(existing_trades.unionByName(new_trades))), BAR_KEY
    )

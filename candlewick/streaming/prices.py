"""Streaming jobs over raw price bars.

These streams set no watermark because late bars must always be counted. They are either stateless
or keep one state row per date or ticker.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.statistics import stats, whole_stats
from candlewick.operators.lookup import with_company_description_small
from candlewick.operators.prices import parse_prices
from candlewick.operators.returns import daily_returns, highest_returns, return_stats
from candlewick.schema import PRICE_FIELDS, RETURN_COLUMNS, TIE_BREAKERS
from candlewick.sources import files
from candlewick.sources.stored_table import StoredTable
from candlewick.streaming.runner import StreamConfig

PRICE_CSV_SCHEMA = ", ".join(
    ["bar_id BIGINT", *(f"{name} STRING" for name in PRICE_FIELDS)]
)


def watch_price_files(
    spark: SparkSession,
    input_dir: str,
    multiline: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """Stream rows from price CSV files as they arrive. An unexpected header fails the query.

    Each file may use LF or CRLF line endings. Quoted CRLFs in a CRLF file are normalized to LF
    unless ``line_sep`` specifies CRLF for all files.
    """
    reader = spark.readStream.options(**files.CSV_OPTIONS, enforceSchema=False)
    return reader.csv(
        input_dir, PRICE_CSV_SCHEMA, multiLine=multiline, lineSep=line_sep
    )


def _returns(raw_bars: DataFrame) -> DataFrame:
    return daily_returns(parse_prices(raw_bars))


def append_daily_returns(
    raw_bars: DataFrame, path: str, progress: StreamConfig
) -> StreamingQuery:
    """Append each parsed bar and its daily return to a Parquet table exactly once."""
    returns = _returns(raw_bars).select(*RETURN_COLUMNS)
    return progress.start(returns.writeStream.format("parquet").option("path", path))


def maintain_market_days(
    raw_bars: DataFrame, table: StoredTable, progress: StreamConfig
) -> StreamingQuery:
    """Maintain daily market return and volume aggregates, updating past dates for late bars."""
    daily_stats = (
        _returns(raw_bars)
        .groupBy("date")
        .agg(
            F.count("*").alias("bar_count"),
            *return_stats(),
            *whole_stats("volume", "sum", "average"),
        )
    )
    return progress.for_each_batch(daily_stats, table.replace, "complete", cache=False)


def ticker_totals(raw_bars: DataFrame) -> DataFrame:
    """Compute return statistics and the latest close per ticker, for batch or streaming input."""
    has_close = F.col("date").isNotNull() & F.col("close").isNotNull()
    # Pack date and id into one exact decimal; a struct would force a sort-based aggregation.
    recency = F.expr(f"unix_date(date) * {2**65}BD + coalesce(bar_id, {-(2**64)}BD)")
    return (
        _returns(raw_bars)
        .withColumn("recency", F.when(has_close, recency))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bar_count"),
            *stats("daily_return", "average", "max", "min"),
            F.sum("daily_return").alias("cumulative_return"),
            F.max(F.when(has_close, F.col("date"))).alias("last_date"),
            F.max_by("close", "recency").alias("last_close"),
        )
    )


def maintain_ticker_totals(
    raw_bars: DataFrame, table: StoredTable, progress: StreamConfig
) -> StreamingQuery:
    """Maintain return statistics and the latest close per ticker, upserting only changed rows."""
    totals = ticker_totals(raw_bars)
    return progress.for_each_batch(
        totals, lambda df: table.upsert(df, ["ticker"]), "update"
    )


def maintain_highest_returns(
    raw_bars: DataFrame,
    companies: DataFrame,
    table: StoredTable,
    progress: StreamConfig,
    n: int = 10,
) -> StreamingQuery:
    """Maintain the top ``n`` bars by daily return. The output table is the only state."""
    columns = "bar_id", "date", "ticker", "daily_return"
    daily_return = F.col("daily_return")
    sort_key = F.struct(
        daily_return.isNull(), -daily_return, *TIE_BREAKERS, daily_return
    )

    def update_top_n(batch_df: DataFrame) -> None:
        candidates = highest_returns(_returns(batch_df), n).select(*columns)
        if table.exists():
            candidates = candidates.union(table.read().select(*columns)).distinct()
        # There are at most 2n candidates: the stored top n plus this batch's top n.
        ranked = F.slice(F.sort_array(F.collect_list(sort_key)), 1, n)
        top_bars = (
            candidates.agg(ranked.alias("ranked"))
            .select(F.posexplode("ranked").alias("index", "bar"))
            .select(
                (F.col("index") + 1).alias("place"),
                *(f"bar.{name}" for name in columns),
            )
        )
        table.replace(with_company_description_small(top_bars, companies))

    return progress.for_each_batch(raw_bars, update_top_n, cache=False)

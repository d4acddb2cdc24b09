"""Price ingestion jobs: validate bars, load secondary-source files and build bars from trades."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import quality
from candlewick.operators.filters import drop_null_rows
from candlewick.operators.prices import latest_per_key, parse_prices
from candlewick.operators.trades import bars_from_trades, clean_trades
from candlewick.plans.exports import export_parquet
from candlewick.schema import BAR_KEY, OHLCV_COLUMNS, PRICE_FIELDS
from candlewick.sources import files
from candlewick.sources.price_files import parse_price_texts, read_price_files
from candlewick.sources.scratch import materialize
from candlewick.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


def validate_prices(raw_bars: DataFrame, output: str) -> DataFrame:
    """Write valid bars as typed rows and quarantine invalid raw rows with a rejection reason.

    Writes ``accepted``, ``quarantine`` and ``status_counts`` under ``output``, and returns the
    status of every bar.
    """
    accepted = export_parquet(quality.accepted_bars(raw_bars), f"{output}/accepted")
    rejected = export_parquet(
        quality.rejected_bars(raw_bars, accepted), f"{output}/quarantine"
    )
    columns = "bar_id", "date", "ticker", "status"
    statuses = (
        accepted.withColumn("status", F.lit(quality.STATUS_OK))
        .select(*columns)
        .union(parse_prices(rejected).select(*columns))
    )
    status_counts = export_parquet(
        statuses.groupBy("status").count(), f"{output}/status_counts"
    )
    log.info("validated bars: %s", dict(status_counts.collect()))
    return statuses


def load_price_files(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Parse every line of the delivered files and overwrite the table at ``output``."""
    parsed = parse_prices(read_price_files(spark, input_dir))
    return export_parquet(parsed.select("file_id", *PRICE_FIELDS), output)


def latest_delivered_bars(deliveries: DataFrame) -> DataFrame:
    """Return the latest secondary-source bar for each ticker and date, with its ``file_id``.

    Rows missing a ticker, date, open or close are dropped. The rest are deduplicated to the
    latest row, ordered by ``delivered_at``, ``file_id`` and line position in ``csv_text``.
    """
    parsed = parse_prices(parse_price_texts(deliveries))
    valid_bars = drop_null_rows(parsed, [*BAR_KEY, "open", "close"])
    order_columns = "delivered_at", "file_id", "line_position"
    return latest_per_key(
        valid_bars, BAR_KEY, order_columns, [*OHLCV_COLUMNS, "file_id"]
    )


def backfill_from_files(table: StoredTable, deliveries: DataFrame) -> DataFrame:
    """Append and return the ``latest_delivered_bars`` whose ticker and date the table lacks."""
    secondary_bars = latest_delivered_bars(deliveries)
    stored = table.read()
    existing_keys = stored.select(*BAR_KEY).distinct()
    missing_bars = materialize(
        secondary_bars.join(existing_keys, list(BAR_KEY), "left_anti")
    )
    table.append(stored.limit(0).unionByName(missing_bars, allowMissingColumns=True))
    return missing_bars


def export_bars_from_trades(trades: DataFrame, prices_path: str) -> DataFrame:
    """Aggregate trades into daily bars and overwrite the price CSV that the returns job reads."""
    bars = materialize(bars_from_trades(clean_trades(trades)))
    files.write_csv(bars.select(*PRICE_FIELDS), prices_path)
    return bars

"""Queries that run the ingestion and maintenance jobs on the raw tables, writing to scratch storage."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import quality, versions
from candlewick.plans import ingest, maintenance
from candlewick.plans.price_master import run_price_master_job
from candlewick.queries import inputs
from candlewick.schema import BAR_COLUMNS, BAR_KEY, OHLCV_COLUMNS
from candlewick.sources import landing
from candlewick.sources.scratch import scratch_folder
from candlewick.sources.stored_table import StoredTable, by_date, by_ticker
from candlewick.sources.tables import read_table

_MICROS_PER_DAY = 86_400_000_000

HALF_YEAR_CLOSE = datetime(2023, 6, 30, 23, tzinfo=timezone.utc)


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid bars, quarantine invalid ones and return each raw bar's validation status."""
    output_dir = scratch_folder(spark, "validation")
    return ingest.validate_prices(inputs.raw_bars(spark, data_dir), output_dir)


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a ticker has no bar."""
    calendar = read_table(spark, data_dir, "market_calendar")
    return quality.find_missing_bar_gaps(inputs.prices(spark, data_dir), calendar)


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the secondary source's CSV files into one typed table, regardless of column layout."""
    scratch_dir = scratch_folder(spark, "price-files")
    landing.stage_price_files(
        read_table(spark, data_dir, "price_files"), f"{scratch_dir}/delivered"
    )
    return ingest.load_price_files(
        spark, f"{scratch_dir}/delivered", f"{scratch_dir}/prices"
    )


def backfill_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in the price table from the secondary source and return the inserted bars."""
    table = StoredTable(spark, scratch_folder(spark, "prices"))
    table.replace(inputs.prices(spark, data_dir).select(*BAR_COLUMNS))
    return ingest.backfill_from_files(table, read_table(spark, data_dir, "price_files"))


def reconcile_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the secondary source's closing prices against the current bars, per ticker."""
    secondary_bars = ingest.latest_delivered_bars(
        read_table(spark, data_dir, "price_files")
    )
    return quality.compare_sources(
        inputs.read_current_bars(spark, data_dir, "close"), secondary_bars
    )


def unexplained_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closing-price changes of more than 25% that are not explained by a stock split."""
    bars = inputs.read_current_bars(spark, data_dir, "close", "volume")
    return quality.find_unexplained_jumps(
        bars, read_table(spark, data_dir, "stock_splits")
    )


def daily_bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into daily bars, export them as a price CSV and return them."""
    path = f"{scratch_folder(spark, 'trade-bars')}/prices"
    return ingest.export_bars_from_trades(read_table(spark, data_dir, "trades"), path)


def upsert_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw bars in yearly batches and return the current bars."""
    table = StoredTable(spark, scratch_folder(spark, "current-bars"), by_date())
    for batch in landing.batches_by_year(inputs.raw_bars(spark, data_dir), "loaded_at"):
        maintenance.upsert_bars(table, batch)
    return versions.active_bars(table.read()).select(*BAR_KEY, *OHLCV_COLUMNS, "bar_id")


def merge_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the correction feed and return the current bars."""
    table = StoredTable(spark, scratch_folder(spark, "current-bars"), by_date())
    maintenance.upsert_bars(table, inputs.raw_bars(spark, data_dir))
    maintenance.apply_corrections(table, read_table(spark, data_dir, "bar_corrections"))
    return versions.active_bars(table.read()).select(
        *BAR_KEY, *OHLCV_COLUMNS, "correction_id"
    )


def refresh_return_history(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Build the history up to ``days`` days before the last load, then refresh it with newer bars."""
    prices = inputs.prices(spark, data_dir)
    last_load_micros = prices.agg(F.unix_micros(F.max("loaded_at"))).first()[0] or 0
    is_new = F.col("loaded_at") >= F.timestamp_micros(
        F.lit(last_load_micros - days * _MICROS_PER_DAY)
    )
    table = StoredTable(spark, scratch_folder(spark, "history"), by_ticker())
    maintenance.refresh_history(table, prices.filter(~is_new))
    maintenance.refresh_history(table, prices.filter(is_new))
    return table.read()


def bars_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = HALF_YEAR_CLOSE
) -> DataFrame:
    """Return a point-in-time snapshot of the bars as of ``moment`` (mid-2023 by default)."""
    raw_tables = (
        read_table(spark, data_dir, name) for name in ("price_bars", "bar_corrections")
    )
    return versions.bars_as_of(*raw_tables, moment)


def price_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections, backfill from the secondary source where it is trusted, and validate the bars."""
    table_names = "price_bars", "bar_corrections", "price_files"
    raw_tables = (read_table(spark, data_dir, name) for name in table_names)
    return run_price_master_job(*raw_tables, scratch_folder(spark, "price-master"))

"""Publish one validated bar per ticker and day from the feed, corrections and secondary source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators import quality, versions
from candlewick.operators.lookup import Lookup
from candlewick.plans.exports import export_parquet
from candlewick.plans.ingest import latest_delivered_bars
from candlewick.plans.parallel import run_together
from candlewick.schema import BAR_KEY, OHLCV_COLUMNS, PRICE_FIELDS
from candlewick.sources import files
from candlewick.sources.scratch import materialize, scratch_scope


def _with_trust_flag(
    secondary_bars: DataFrame, tolerance: float, min_agreeing_percent: int
) -> DataFrame:
    primary_close = F.col("our_close")
    compared_days = F.col("compared_days")
    agreeing_days = F.col("agreeing_days")
    within_tolerance = (primary_close > 0) & (
        F.abs(F.col("close") - primary_close) <= tolerance * primary_close
    )
    day_counts = secondary_bars.groupBy("ticker").agg(
        F.count_if(primary_close > 0).alias("compared_days"),
        F.count_if(within_tolerance).alias("agreeing_days"),
    )
    meets_threshold = 100 * agreeing_days >= min_agreeing_percent * compared_days
    return day_counts.withColumn("is_trusted", (compared_days > 0) & meets_threshold)


@scratch_scope()
def run_price_master_job(
    raw_bars: DataFrame,
    raw_corrections: DataFrame,
    deliveries: DataFrame,
    output: str,
    tolerance: float = 0.005,
    min_agreeing_percent: int = 95,
) -> DataFrame:
    """Overwrite all outputs under ``output`` and return each bar with its source and status.

    The secondary source backfills a ticker's missing bars only if its closes are within
    ``tolerance`` of the primary closes on at least ``min_agreeing_percent`` percent of overlapping
    days. It never restores a bar deleted by a correction. Writes those decisions to ``trust``, all
    bars to ``checked``, valid bars to the ``prices`` CSV, invalid bars to ``quarantine``, and
    counts by source and status to ``status_counts``.
    """
    latest = materialize(
        versions.latest_versions(versions.all_versions(raw_bars, raw_corrections))
    )
    primary_closes = latest.select(
        *BAR_KEY, F.col("close").alias("our_close"), "is_deleted"
    )
    secondary_bars = materialize(
        latest_delivered_bars(deliveries).join(primary_closes, [*BAR_KEY], "left")
    )
    trust_flags = export_parquet(
        _with_trust_flag(secondary_bars, tolerance, min_agreeing_percent),
        f"{output}/trust",
    )

    missing_bars = secondary_bars.filter(F.col("is_deleted").isNull())
    backfill_bars = (
        Lookup(trust_flags, "ticker")
        .onto(missing_bars, skewed=False)
        .filter("is_trusted")
    )
    source = F.when(F.col("correction_id").isNull(), "feed").otherwise("correction")
    bars = versions.active_bars(latest).select(
        *BAR_KEY, *OHLCV_COLUMNS, source.alias("source")
    )
    bars = bars.union(backfill_bars.select(*BAR_KEY, *OHLCV_COLUMNS, F.lit("file")))
    status = F.coalesce(quality.rejection_reason(), F.lit(quality.STATUS_OK))
    checked = export_parquet(bars.withColumn("status", status), f"{output}/checked")

    is_valid = F.col("status") == quality.STATUS_OK
    status_counts = checked.groupBy("source", "status").count()
    run_together(
        checked.sparkSession,
        lambda: files.write_csv(
            checked.filter(is_valid).select(*PRICE_FIELDS), f"{output}/prices"
        ),
        lambda: files.write_parquet(checked.filter(~is_valid), f"{output}/quarantine"),
        lambda: files.write_parquet(status_counts, f"{output}/status_counts"),
    )
    return checked

"""Data quality checks for ingested bars: invalid rows, duplicates, gaps and price anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import percent_change, round_half_away
from candlewick.operators.filters import drop_null_rows, filter_without_pushdown
from candlewick.operators.lookup import Lookup
from candlewick.operators.prices import parse_prices
from candlewick.operators.running import RunningWindowSpec, with_running_totals
from candlewick.operators.series import split_adjusted_returns
from candlewick.schema import BAR_COLUMNS, BAR_KEY, PRICE_FIELDS, OHLC_COLUMNS

STATUS_OK = "ok"
STATUS_DUPLICATE = "repeat"


def rejection_reason() -> Column:
    """Return the first validation rule that a parsed bar fails, or null if it is valid."""
    lowest_price = F.least(*(F.coalesce(name, F.lit(0.0)) for name in OHLC_COLUMNS))
    out_of_range = (F.greatest("open", "close") > F.col("high")) | (
        F.least("open", "close") < F.col("low")
    )
    return (
        F.when(F.col("ticker").isNull(), "no_ticker")
        .when(F.col("date").isNull(), "bad_date")
        .when(lowest_price <= 0, "bad_price")
        .when(F.col("volume").isNull() | (F.col("volume") < 0), "bad_volume")
        .when(out_of_range, "bad_range")
    )


def accepted_bars(raw_df: DataFrame) -> DataFrame:
    """Parse and deduplicate valid bars, keeping the lowest ``bar_id`` and a ``copies`` count."""
    valid_df = filter_without_pushdown(
        parse_prices(raw_df), rejection_reason().isNull()
    )
    aggregates = F.min("bar_id").alias("bar_id"), F.count("*").alias("copies")
    return (
        valid_df.groupBy(*PRICE_FIELDS).agg(*aggregates).select(*BAR_COLUMNS, "copies")
    )


def rejected_bars(raw_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the raw rows not in ``accepted_df``, with the rejection reason as ``status``.

    Validation failures can be detected from the row alone, so the lookup table only needs the
    bars that have duplicates.
    """
    join_key = F.struct(*PRICE_FIELDS).alias("_fields")
    duplicated_df = accepted_df.filter("copies > 1").select(
        join_key, F.col("bar_id").alias("_first_id")
    )
    parsed_df = parse_prices(raw_df.withColumn("_raw", F.struct("*")))
    joined_df = Lookup(duplicated_df, "_fields").onto(
        parsed_df.select("_raw", join_key, rejection_reason().alias("_defect"))
    )
    status = F.coalesce(
        "_defect", F.when(F.col("_raw.bar_id") != F.col("_first_id"), STATUS_DUPLICATE)
    )
    return drop_null_rows(
        joined_df.select("_raw.*", status.alias("status")), ["status"]
    )


def index_trading_days(calendar: DataFrame) -> DataFrame:
    """Assign each trading ``date`` a consecutive 1-based ``day`` index."""
    day_index_spec = RunningWindowSpec(
        "day", ("date",), lambda totals: {"day": totals.count}
    )
    trading_dates = calendar.filter("is_open").select(
        F.col("calendar_date").alias("date"), F.lit(1).alias("day")
    )
    return with_running_totals(trading_dates, None, day_index_spec)


def find_missing_bar_gaps(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each ticker's consecutive bars."""
    # The broadcast table has one row per trading day.
    trading_days = F.broadcast(index_trading_days(calendar))

    day = F.col("day")
    previous_day = F.col("previous")
    gaps = (
        drop_null_rows(prices.join(trading_days, "date", "left"), ["ticker", "day"])
        .select("ticker", "day")
        .distinct()
        .withColumn(
            "previous", F.lag(day).over(Window.partitionBy("ticker").orderBy(day))
        )
        .filter(day - previous_day > 1)
        .select(
            "ticker", (previous_day + 1).alias("first_day"), (day - 1).alias("last_day")
        )
    )
    gap_length = F.col("last_day") - F.col("first_day") + 1
    return (
        gaps.join(trading_days.toDF("first_missing", "first_day"), "first_day")
        .join(trading_days.toDF("last_missing", "last_day"), "last_day")
        .select(
            "ticker",
            "first_missing",
            "last_missing",
            gap_length.cast("int").alias("missing_days"),
        )
    )


def compare_sources(
    current_df: DataFrame, secondary_df: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Reconcile closing prices against the current bars for each ticker in a secondary source.

    Both inputs must be unique on ticker and date. Differences are a percentage of the current
    close, and a day counts as a mismatch if its difference exceeds ``tolerance``.
    """
    current_closes = current_df.select(*BAR_KEY, F.col("close").alias("our_close"))
    abs_pct_diff = F.abs(percent_change(F.col("our_close"), F.col("close")))
    return (
        secondary_df.join(current_closes, list(BAR_KEY), "left")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("delivered_days"),
            F.count(abs_pct_diff).alias("compared_days"),
            F.count_if(abs_pct_diff > tolerance).alias("differing_days"),
            F.max(abs_pct_diff).alias("max_difference"),
        )
    )


def find_unexplained_jumps(
    bars: DataFrame, split_notices: DataFrame, threshold: float = 25.0
) -> DataFrame:
    """Find current bars whose split-adjusted close moved by more than ``threshold`` percent.

    These indicate a bad tick, a split without a valid notice, or a news event worth reviewing.
    """
    adjusted_df = split_adjusted_returns(bars, split_notices)
    # Round so that floating-point error in a split factor cannot flag a move at the threshold.
    abs_return = round_half_away(F.abs("close_return"), 6)
    return adjusted_df.filter(abs_return > threshold).drop("factor", "adjusted_volume")

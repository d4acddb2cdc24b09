"""Parse raw CSV fields into typed bars and deduplicate them by ticker and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import parsing
from candlewick.operators.filters import drop_null_rows
from candlewick.schema import (
    BAR_KEY,
    OHLCV_COLUMNS,
    HISTORY_COLUMNS,
    HISTORY_METRICS,
    OHLC_COLUMNS,
)

# Name of the cumulative return column in history files written by legacy tools.
_LEGACY_CUMULATIVE_NAME = "daily_return_CumSal"

_PRICE_PARSERS = {
    "date": parsing.parse_date,
    **dict.fromkeys(OHLC_COLUMNS, parsing.parse_price),
    "volume": parsing.parse_volume,
    "ticker": parsing.parse_text,
}
_HISTORY_PARSERS = {
    **_PRICE_PARSERS,
    **dict.fromkeys(HISTORY_METRICS, parsing.parse_statistic),
}


def parse_prices(raw_df: DataFrame) -> DataFrame:
    """Parse the date, price, volume and ticker columns, and pass all others through.

    A malformed value becomes null; it never drops its row or fails the job.
    """
    return raw_df.select(
        *(_PRICE_PARSERS.get(name, F.col)(name) for name in raw_df.columns)
    )


def parse_history(raw_df: DataFrame) -> DataFrame:
    """Parse a CSV return history, accepting the current or legacy cumulative column name."""
    renamed_df = raw_df.withColumnRenamed(
        _LEGACY_CUMULATIVE_NAME.lower(), "cumulative_return"
    )
    return renamed_df.select(
        *(_HISTORY_PARSERS.get(name, F.col)(name) for name in HISTORY_COLUMNS)
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key, taking all ``value_cols`` from its latest row, including nulls.

    Partial aggregation reduces a hot key's duplicates to one row per task before the shuffle.
    """
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def current_bars(
    prices: DataFrame, columns: Sequence[str] = OHLCV_COLUMNS
) -> DataFrame:
    """Return the key and ``columns`` of the most recently loaded bar for each ticker and date.

    The result has at most one row per ticker and day. Each ticker's row count is therefore bounded
    by the calendar, however many bars were reported, so it is safe to window by ticker.
    """
    return latest_per_key(
        drop_null_rows(prices, BAR_KEY), BAR_KEY, ["loaded_at", "bar_id"], columns
    )

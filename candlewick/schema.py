"""Column lists for the tables shared between operators and jobs."""

OHLC_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*OHLC_COLUMNS, "volume")
PRICE_FIELDS = ("date", *OHLCV_COLUMNS, "ticker")
BAR_COLUMNS = ("bar_id", *PRICE_FIELDS)
BAR_KEY = ("ticker", "date")

# All bar rankings break ties on these columns, ascending with nulls first.
TIE_BREAKERS = ("date", "ticker", "bar_id")

RETURN_COLUMNS = (*BAR_COLUMNS, "daily_return", "percentage_rounded")
RETURN_METRICS = (*OHLCV_COLUMNS, "daily_return", "percentage_rounded")

HISTORY_INPUTS = ("bar_id", "date", "open", "close", "volume", "ticker")
HISTORY_METRICS = (
    "daily_return",
    "average_daily_return",
    "max_daily_return",
    "min_daily_return",
    "cumulative_return",
)
HISTORY_COLUMNS = (
    "bar_id",
    "date",
    "open",
    "close",
    *HISTORY_METRICS,
    "volume",
    "ticker",
)

VOLUME_METRICS = ("average_volume", "sum_volume", "max_volume", "min_volume")
_VOLUME_BASE_COLUMNS = (
    "bar_id",
    "date",
    "open",
    "close",
    "daily_return",
    "average_daily_return",
    "volume",
)
_COMPANY_COLUMNS = ("ticker", "company_description")
VOLUME_COLUMNS = (*_VOLUME_BASE_COLUMNS, *VOLUME_METRICS, *_COMPANY_COLUMNS)
ACTIVITY_COLUMNS = (
    *_VOLUME_BASE_COLUMNS,
    "average_volume",
    "trading_frequency",
    *_COMPANY_COLUMNS,
)
VOLUME_ACTIVITY_COLUMNS = (
    *_VOLUME_BASE_COLUMNS,
    *VOLUME_METRICS,
    "trading_frequency",
    *_COMPANY_COLUMNS,
)

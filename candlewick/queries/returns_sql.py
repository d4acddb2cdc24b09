"""DuckDB SQL equivalents of the queries in ``returns``."""

from candlewick.queries.inputs import TRACKED_TICKER_SUBSTRING, WATCHLIST
from candlewick.queries.inputs_sql import (
    TIE_BREAK_ORDER,
    WITH_HISTORY,
    WITH_RETURNS,
    bigint_sum,
)
from candlewick.schema import RETURN_METRICS

RETURN_STATS = """
    avg(daily_return) AS average_daily_return, max(daily_return) AS max_daily_return,
    min(daily_return) AS min_daily_return, sum(daily_return) AS sum_daily_return"""

TYPED_PRICES_SQL = f"{WITH_RETURNS} SELECT * EXCLUDE (loaded_at) FROM prices"

DAILY_RETURNS_SQL = f"{WITH_RETURNS} SELECT * EXCLUDE (loaded_at) FROM returns"

FILTER_TICKER_SQL = (
    f"{TYPED_PRICES_SQL} WHERE contains(ticker, '{TRACKED_TICKER_SUBSTRING}')"
)

RANKED_RETURN_STATS_SQL = f"""{WITH_HISTORY}
SELECT bar_id, ticker, date, daily_return, average_daily_return, max_daily_return, min_daily_return
FROM history"""

CUMULATIVE_RETURNS_SQL = f"""{WITH_HISTORY}
SELECT bar_id, ticker, date, daily_return, cumulative_return FROM history"""

RETURN_HISTORY_SQL = f"{WITH_HISTORY} SELECT * FROM history"

HIGHEST_RETURNS_SQL = f"""{WITH_RETURNS}
SELECT bar_id, date, open, close, daily_return, percentage_rounded, volume, ticker
FROM returns ORDER BY daily_return DESC NULLS LAST, {TIE_BREAK_ORDER} LIMIT 10"""

LOWEST_RETURN_SQL = f"""{WITH_RETURNS}
SELECT bar_id, date, daily_return, ticker
FROM returns ORDER BY daily_return NULLS LAST, {TIE_BREAK_ORDER} LIMIT 1"""

_LATEST_TEN = "ORDER BY date DESC NULLS LAST, ticker NULLS FIRST, bar_id LIMIT 10"

LATEST_HISTORY_ROWS_SQL = f"{RETURN_HISTORY_SQL} {_LATEST_TEN}"

LATEST_PRICE_ROWS_SQL = f"{TYPED_PRICES_SQL} {_LATEST_TEN}"

LOWEST_CUMULATIVE_RETURNS_SQL = f"""{RETURN_HISTORY_SQL}
WHERE contains(ticker, '{TRACKED_TICKER_SUBSTRING}')
ORDER BY cumulative_return NULLS LAST, {TIE_BREAK_ORDER} LIMIT 5"""

MARKET_RETURNS_BY_DAY_SQL = f"""{WITH_RETURNS}
SELECT date, {RETURN_STATS} FROM returns GROUP BY date"""

RETURNS_BY_YEAR_SQL = f"""{WITH_RETURNS}
SELECT year(date)::INT AS year, ticker, {RETURN_STATS} FROM returns GROUP BY 1, 2"""

RETURNS_BY_QUARTER_SQL = f"""{WITH_RETURNS}
SELECT quarter(date)::INT AS quarter, ticker, {RETURN_STATS} FROM returns GROUP BY 1, 2"""

RETURNS_BY_TICKER_SQL = f"""{WITH_RETURNS}
SELECT ticker, avg(daily_return) AS average_daily_return, max(daily_return) AS max_daily_return,
       min(daily_return) AS min_daily_return, avg(open) AS average_open, avg(close) AS average_close
FROM returns GROUP BY ticker"""

_YEARLY_METRICS = {
    "average_open": "avg(open)",
    "average_close": "avg(close)",
    "average_daily_return": "avg(daily_return)",
    "sum_daily_return": "sum(daily_return)",
    "sum_volume": bigint_sum("volume"),
    "average_volume": "avg(volume)",
}
_LONG_COLUMNS = ", ".join(
    f"{agg_expr} AS {name}" for name, agg_expr in _YEARLY_METRICS.items()
)
_WIDE_COLUMNS = ", ".join(
    f"any_value({name}) FILTER (ticker = '{ticker}') AS {ticker}_{name}"
    for ticker in WATCHLIST
    for name in _YEARLY_METRICS
)

YEARLY_TICKER_MEASURES_SQL = f"""{WITH_RETURNS}
SELECT year(date)::INT AS year, ticker, {_LONG_COLUMNS} FROM returns GROUP BY 1, 2"""

YEARLY_TICKER_PIVOT_SQL = f"""
SELECT year, {_WIDE_COLUMNS} FROM ({YEARLY_TICKER_MEASURES_SQL}) GROUP BY year"""

_EXACT_PROFILES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean,
           stddev_samp(x) AS stddev, min(x) AS min_value, quantile_disc(x, 0.25) AS p25,
           quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM returns)""" for name in RETURN_METRICS)

PROFILE_RETURNS_EXACT_SQL = f"{WITH_RETURNS} {_EXACT_PROFILES}"

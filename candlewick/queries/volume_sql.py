"""DuckDB SQL equivalents of the queries in ``volume``."""

from candlewick.queries.inputs_sql import (
    DESCRIPTION_EXPR,
    CUMULATIVE_FRAME,
    TIE_BREAK_ORDER,
    WITH_HISTORY,
    WITH_RETURNS,
    bigint_mean,
    bigint_sum,
)

_WITH_ACTIVITY = f"""{WITH_HISTORY},
volumes AS (
    SELECT *,
           (sum(volume) OVER busy // nullif(count(volume) OVER busy, 0))::BIGINT AS average_volume,
           try_cast(sum(volume) OVER busy AS BIGINT) AS sum_volume,
           max(volume) OVER busy AS max_volume,
           min(volume) OVER busy AS min_volume
    FROM history
    WINDOW busy AS (PARTITION BY ticker
                    ORDER BY volume DESC NULLS LAST, date NULLS FIRST, bar_id {CUMULATIVE_FRAME})),
activity AS (
    SELECT bar_id, date, open, close, daily_return, average_daily_return,
           volume, average_volume, sum_volume, max_volume, min_volume,
           try_cast(trunc(close * volume - average_volume) AS BIGINT) AS trading_frequency,
           ticker, {DESCRIPTION_EXPR}
    FROM volumes LEFT JOIN companies USING (ticker))"""

_VOLUME_STATS = (
    f"{bigint_sum('volume')} AS sum_volume, {bigint_mean('volume')} AS average_volume"
)

_FREQUENCY_STATS = f"""
    {bigint_mean("trading_frequency")} AS average_trading_frequency,
    {bigint_sum("trading_frequency")} AS sum_trading_frequency,
    max(trading_frequency) AS max_trading_frequency,
    min(trading_frequency) AS min_trading_frequency,
    avg(daily_return) AS average_daily_return"""

DESCRIBE_TICKERS_SQL = f"""{WITH_RETURNS}
SELECT bar_id, date, ticker, {DESCRIPTION_EXPR} FROM prices LEFT JOIN companies USING (ticker)"""

VOLUME_ACTIVITY_SQL = f"{_WITH_ACTIVITY} SELECT * FROM activity"

RANKED_VOLUME_STATS_SQL = f"""{_WITH_ACTIVITY}
SELECT bar_id, ticker, date, volume, average_volume, sum_volume, max_volume, min_volume
FROM volumes"""

TRADING_ACTIVITY_SQL = f"""{_WITH_ACTIVITY}
SELECT * EXCLUDE (sum_volume, max_volume, min_volume) FROM activity"""

HIGHEST_AVERAGE_VOLUME_SQL = f"""{_WITH_ACTIVITY}
SELECT * EXCLUDE (trading_frequency) FROM activity
ORDER BY average_volume DESC NULLS LAST, {TIE_BREAK_ORDER} LIMIT 10"""

MOST_TRADED_SQL = f"""{TRADING_ACTIVITY_SQL}
ORDER BY trading_frequency DESC NULLS LAST, {TIE_BREAK_ORDER} LIMIT 10"""

MOST_TRADED_BY_DAY_SQL = f"""{_WITH_ACTIVITY}
SELECT date, bar_id, ticker, volume, trading_frequency, company_description FROM activity
WHERE date IS NOT NULL AND ticker IS NOT NULL AND trading_frequency IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY trading_frequency DESC, ticker, bar_id) = 1"""

MARKET_VOLUME_BY_DAY_SQL = f"""{WITH_RETURNS}
SELECT date, {_VOLUME_STATS}, avg(daily_return) AS average_daily_return
FROM returns GROUP BY date"""

MARKET_VOLUME_BY_MONTH_SQL = f"""{WITH_RETURNS}
SELECT month(date)::INT AS month, {_VOLUME_STATS},
       avg(daily_return) AS average_daily_return, max(daily_return) AS max_daily_return
FROM returns GROUP BY 1"""

VOLUME_BY_QUARTER_SQL = f"""{WITH_RETURNS}
SELECT quarter(date)::INT AS quarter, ticker, {_VOLUME_STATS},
       max(volume) AS max_volume, min(volume) AS min_volume,
       avg(daily_return) AS average_daily_return, max(daily_return) AS max_daily_return
FROM returns GROUP BY 1, 2"""

ACTIVITY_BY_QUARTER_SQL = f"""{_WITH_ACTIVITY}
SELECT quarter(date)::INT AS quarter, ticker, {_FREQUENCY_STATS} FROM activity GROUP BY 1, 2"""

ACTIVITY_BY_YEAR_SQL = f"""{_WITH_ACTIVITY}
SELECT year(date)::INT AS year, ticker, {_FREQUENCY_STATS} FROM activity GROUP BY 1, 2"""

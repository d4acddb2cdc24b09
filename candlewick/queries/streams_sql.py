"""DuckDB SQL for the final output tables of the queries in ``streams``."""

from candlewick.queries.inputs_sql import (
    DESCRIPTION_EXPR,
    TIE_BREAK_ORDER,
    WITH_RETURNS,
    bigint_mean,
    bigint_sum,
)
from candlewick.queries.returns_sql import RETURN_STATS
from candlewick.queries.upkeep_sql import LATEST_CORRECTIONS_CTE

MARKET_DAYS_SQL = f"""{WITH_RETURNS}
SELECT date, count(*) AS bar_count, {RETURN_STATS},
       {bigint_sum("volume")} AS sum_volume, {bigint_mean("volume")} AS average_volume
FROM returns GROUP BY date"""

TICKER_TOTALS_SQL = f"""{WITH_RETURNS}
SELECT ticker, count(*) AS bar_count, avg(daily_return) AS average_daily_return,
       max(daily_return) AS max_daily_return, min(daily_return) AS min_daily_return,
       sum(daily_return) AS cumulative_return,
       max(date) FILTER (close IS NOT NULL) AS last_date,
       last(close ORDER BY date, bar_id)
           FILTER (close IS NOT NULL AND date IS NOT NULL) AS last_close
FROM returns GROUP BY ticker"""

PLACED_HIGHEST_RETURNS_SQL = f"""{WITH_RETURNS}
SELECT (row_number() OVER (ORDER BY daily_return DESC NULLS LAST, {TIE_BREAK_ORDER}))::INT AS place,
       bar_id, date, ticker, daily_return, {DESCRIPTION_EXPR}
FROM returns LEFT JOIN companies USING (ticker) ORDER BY place LIMIT 10"""

CORRECTION_STATES_SQL = f"""WITH {LATEST_CORRECTIONS_CTE}
SELECT ticker, date, open, high, low, close, volume, correction_id, false AS is_deleted
FROM corrections WHERE change_type = 'upsert'
UNION ALL
SELECT ticker, date, NULL, NULL, NULL, NULL, NULL, correction_id, true
FROM corrections WHERE change_type = 'delete'"""

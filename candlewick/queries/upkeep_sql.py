"""DuckDB SQL equivalents of the queries in ``upkeep``."""

from candlewick.queries.analytics_sql import SPLIT_ADJUSTED_RETURNS_SQL
from candlewick.queries.inputs_sql import (
    TYPED_FIELDS,
    CLEAN_TRADES_CTE,
    WITH_CURRENT_BARS,
    WITH_RETURNS,
    bars_as_of_subquery,
    bigint_sum,
)
from candlewick.schema import PRICE_FIELDS

_BAR_SELECT_LIST = "ticker, date, open, high, low, close, volume"
_FIELDS_BY_HEADER = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}" for name in PRICE_FIELDS
)

_FILE_LINES_CTE = rf"""
numbered AS (
    SELECT file_id, delivered_at, number, regexp_replace(text, '\r$', '') AS line
    FROM price_files,
         unnest(string_split(ltrim(csv_text, chr(65279)), chr(10)))
             WITH ORDINALITY t(text, number)),
split AS (
    SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM numbered WHERE trim(line, ' ') != ''),
headed AS (
    SELECT *, [lower(trim(name)) FOR name IN first(fields) OVER by_file] AS names
    FROM split WINDOW by_file AS (PARTITION BY file_id ORDER BY number)
    QUALIFY row_number() OVER by_file > 1),
file_lines AS (
    SELECT file_id, delivered_at, number, {TYPED_FIELDS}
    FROM (SELECT file_id, delivered_at, number, {_FIELDS_BY_HEADER} FROM headed))"""

LATEST_CORRECTIONS_CTE = f"""
corrections AS (
    SELECT *
    FROM (SELECT correction_id, change_type, issued_at, {TYPED_FIELDS} FROM bar_corrections)
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY ticker, date
                               ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1)"""

_INVALID_OHLCV_CASES = """
            WHEN (open > 0 AND high > 0 AND low > 0 AND close > 0) IS NOT TRUE THEN 'bad_price'
            WHEN (volume >= 0) IS NOT TRUE THEN 'bad_volume'
            WHEN open > high OR close > high OR open < low OR close < low THEN 'bad_range'"""

VALIDATE_PRICES_SQL = f"""{WITH_RETURNS}
SELECT bar_id, date, ticker,
       CASE WHEN ticker IS NULL THEN 'no_ticker'
            WHEN date IS NULL THEN 'bad_date' {_INVALID_OHLCV_CASES}
            WHEN row_number() OVER (PARTITION BY {_BAR_SELECT_LIST} ORDER BY bar_id) > 1 THEN 'repeat'
            ELSE 'ok' END AS status
FROM prices"""

MISSING_BAR_GAPS_SQL = f"""{WITH_RETURNS},
open_days AS (SELECT calendar_date AS day FROM market_calendar WHERE is_open),
steps AS (
    SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous
    FROM prices WHERE ticker IS NOT NULL AND date IN (FROM open_days))
SELECT ticker, min(day) AS first_missing, max(day) AS last_missing, count(*)::INT AS missing_days
FROM steps JOIN open_days ON day > previous AND day < date GROUP BY ticker, date"""

LOAD_PRICE_FILES_SQL = (
    f"WITH {_FILE_LINES_CTE} SELECT * EXCLUDE (delivered_at, number) FROM file_lines"
)

_DELIVERED_BARS_CTE = f"""{_FILE_LINES_CTE},
delivered AS (
    SELECT {_BAR_SELECT_LIST}, file_id FROM file_lines
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date
                               ORDER BY delivered_at DESC, file_id DESC, number DESC) = 1)"""

BACKFILL_FROM_FILES_SQL = f"""{WITH_RETURNS}, {_DELIVERED_BARS_CTE}
SELECT * FROM delivered ANTI JOIN prices USING (ticker, date)"""

RECONCILE_PRICE_SOURCES_SQL = f"""{WITH_CURRENT_BARS}, {_DELIVERED_BARS_CTE},
compared AS (
    SELECT ticker, abs((d.close - c.close) / nullif(c.close, 0) * 100) AS difference
    FROM delivered d LEFT JOIN current_bars c USING (ticker, date))
SELECT ticker, count(*) AS delivered_days, count(difference) AS compared_days,
       count(*) FILTER (difference > 0.1) AS differing_days, max(difference) AS max_difference
FROM compared GROUP BY ticker"""

UNEXPLAINED_PRICE_JUMPS_SQL = f"""
SELECT ticker, date, adjusted_close, close_return FROM ({SPLIT_ADJUSTED_RETURNS_SQL})
WHERE round(abs(close_return), 6) > 25"""

BARS_FROM_TRADES_SQL = f"""
WITH {CLEAN_TRADES_CTE},
bars AS (
    SELECT ticker, make_timestamp(epoch_us(traded_at))::DATE AS date,
           first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY traded_at, trade_id) AS close,
           {bigint_sum("shares")} AS volume, count(*) AS trade_count
    FROM usable GROUP BY 1, 2)
SELECT *, (close - open) / open * 100 AS daily_return FROM bars"""

CURRENT_BARS_SQL = (
    f"{WITH_CURRENT_BARS} SELECT {_BAR_SELECT_LIST}, bar_id FROM current_bars"
)

CORRECTED_BARS_SQL = f"""{WITH_CURRENT_BARS}, {LATEST_CORRECTIONS_CTE}
SELECT {_BAR_SELECT_LIST}, correction_id FROM corrections WHERE change_type = 'upsert'
UNION ALL
SELECT {_BAR_SELECT_LIST}, NULL FROM current_bars ANTI JOIN corrections USING (ticker, date)"""

BARS_AS_OF_SQL = f"""{WITH_RETURNS}
SELECT * EXCLUDE moment FROM {bars_as_of_subquery("SELECT TIMESTAMP '2023-06-30 23:00:00' AS moment")}"""

PRICE_MASTER_SQL = f"""WITH {LATEST_CORRECTIONS_CTE}, {_DELIVERED_BARS_CTE},
corrected AS ({CORRECTED_BARS_SQL}),
trusted AS (
    SELECT ticker FROM delivered d JOIN corrected c USING (ticker, date) WHERE c.close > 0
    GROUP BY ticker
    HAVING 100 * count(*) FILTER (abs(d.close - c.close) <= 5e-3 * c.close) >= 95 * count(*)),
merged AS (
    SELECT {_BAR_SELECT_LIST}, if(correction_id IS NULL, 'feed', 'correction') AS source FROM corrected
    UNION ALL
    SELECT {_BAR_SELECT_LIST}, 'file' FROM delivered SEMI JOIN trusted USING (ticker)
    ANTI JOIN corrected USING (ticker, date) ANTI JOIN corrections USING (ticker, date))
SELECT *, CASE {_INVALID_OHLCV_CASES} ELSE 'ok' END AS status FROM merged"""

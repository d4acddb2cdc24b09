"""DuckDB SQL for the CTEs and expressions shared by the SQL versions of the queries."""

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_DATE_PATTERN = r"^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)"

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
TIE_BREAK_ORDER = "date NULLS FIRST, ticker NULLS FIRST, bar_id"
DESCRIPTION_EXPR = "coalesce(description, 'not value') AS company_description"


def parse_price_sql(column: str) -> str:
    value = f"try_cast({column} AS DOUBLE)"
    is_numeric = f"regexp_full_match({column}, '{_NUMBER_PATTERN}')"
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def bigint_sum(column: str) -> str:
    return f"try_cast(sum({column}) AS BIGINT)"


def bigint_mean(column: str) -> str:
    return f"(sum({column}) // nullif(count({column}), 0))::BIGINT"


TYPED_FIELDS = f"""
    CASE WHEN NOT starts_with(ltrim(date), '0000')
         THEN try_cast(regexp_extract(date, '{_DATE_PATTERN}', 1) AS DATE) END AS date,
    {parse_price_sql("open")} AS open,
    {parse_price_sql("high")} AS high,
    {parse_price_sql("low")} AS low,
    {parse_price_sql("close")} AS close,
    CASE WHEN NOT regexp_full_match(volume, '{_NUMBER_PATTERN}') THEN NULL
         WHEN regexp_matches(volume, '[eE]') THEN try_cast(trunc({parse_price_sql("volume")}) AS BIGINT)
         WHEN regexp_matches(volume, '^[ +-]*[.]') THEN 0
         ELSE try_cast(split_part(volume, '.', 1) AS BIGINT) END AS volume,
    nullif(ticker, '') AS ticker"""

WITH_RETURNS = f"""
WITH RECURSIVE
prices AS (SELECT bar_id, {TYPED_FIELDS}, loaded_at FROM price_bars),
changes AS (SELECT *, (close - open) / nullif(open, 0) * 100 AS daily_return FROM prices),
returns AS (
    SELECT *,
           coalesce(round(try_cast(daily_return::VARCHAR AS DECIMAL(38, 22)), 2)::VARCHAR::DOUBLE,
                    daily_return) AS percentage_rounded
    FROM changes)"""

WITH_HISTORY = f"""{WITH_RETURNS},
history AS (
    SELECT bar_id, date, open, close, daily_return,
           avg(daily_return) OVER ranked AS average_daily_return,
           max(daily_return) OVER ranked AS max_daily_return,
           min(daily_return) OVER ranked AS min_daily_return,
           sum(daily_return) OVER dated AS cumulative_return,
           volume, ticker
    FROM returns
    WINDOW ranked AS (PARTITION BY ticker
                      ORDER BY daily_return DESC NULLS LAST, date NULLS FIRST, bar_id {CUMULATIVE_FRAME}),
           dated AS (PARTITION BY ticker ORDER BY date NULLS FIRST, bar_id {CUMULATIVE_FRAME}))"""

WITH_CURRENT_BARS = f"""{WITH_RETURNS},
current_bars AS (
    SELECT * FROM changes WHERE ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, bar_id DESC) = 1),
current_returns AS (SELECT * FROM current_bars WHERE daily_return IS NOT NULL)"""

CLEAN_TRADES_CTE = """usable AS (
    SELECT DISTINCT * FROM trades
    WHERE ticker != '' AND traded_at IS NOT NULL AND price > 0 AND isfinite(price)
      AND shares > 0)"""


def bars_as_of_subquery(timestamps_sql: str) -> str:
    """Build a subquery of corrected bars as of each UTC ``moment`` in ``timestamps_sql``.

    Requires the ``prices`` CTE.
    """
    bar_columns = "moment, ticker, date, open, high, low, close, volume"
    return f"""(
    WITH changed AS (
        SELECT *
        FROM (SELECT correction_id, change_type, issued_at, {TYPED_FIELDS} FROM bar_corrections),
             ({timestamps_sql})
        WHERE change_type IN ('upsert', 'delete')
          AND coalesce(epoch_us(issued_at) <= epoch_us(moment), date < moment::DATE)
        QUALIFY row_number() OVER (PARTITION BY moment, ticker, date
                                   ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1),
    loaded AS (
        SELECT * FROM prices, ({timestamps_sql}) WHERE epoch_us(loaded_at) <= epoch_us(moment)
        QUALIFY row_number() OVER (PARTITION BY moment, ticker, date
                                   ORDER BY loaded_at DESC, bar_id DESC) = 1)
    FROM (SELECT {bar_columns}, correction_id FROM changed WHERE change_type = 'upsert'
          UNION ALL
          SELECT {bar_columns}, NULL FROM loaded ANTI JOIN changed USING (moment, ticker, date))
    WHERE ticker IS NOT NULL AND date IS NOT NULL)"""

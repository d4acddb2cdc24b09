"""DuckDB SQL equivalents of the queries in ``analytics``."""

from candlewick.queries.inputs_sql import (
    DESCRIPTION_EXPR,
    CUMULATIVE_FRAME,
    CLEAN_TRADES_CTE,
    WITH_CURRENT_BARS,
    WITH_RETURNS,
    bars_as_of_subquery,
    bigint_sum,
)

_TICKER_DATE_WINDOW = "PARTITION BY ticker ORDER BY date"

BEST_AND_WORST_BY_DAY_SQL = f"""{WITH_RETURNS}
SELECT date,
       first(ticker ORDER BY daily_return DESC, ticker NULLS LAST) AS best_ticker,
       max(daily_return) AS best_return,
       first(ticker ORDER BY daily_return, ticker NULLS LAST) AS worst_ticker,
       min(daily_return) AS worst_return,
       avg(daily_return) AS average_daily_return,
       count(*) FILTER (daily_return > 0) AS advancing,
       count(*) FILTER (daily_return < 0) AS declining
FROM returns WHERE date IS NOT NULL AND daily_return IS NOT NULL GROUP BY date"""

AVERAGE_TURNOVER_RANKING_SQL = f"""{WITH_CURRENT_BARS},
tickers AS (
    SELECT ticker, count(*) AS day_count, avg(close * volume) AS average_turnover
    FROM current_bars WHERE close IS NOT NULL AND volume IS NOT NULL GROUP BY ticker)
SELECT tickers.*, rank() OVER (ORDER BY average_turnover DESC) AS turnover_rank, {DESCRIPTION_EXPR}
FROM tickers LEFT JOIN companies USING (ticker)"""

VOLATILITY_BY_YEAR_SQL = f"""{WITH_CURRENT_BARS}
SELECT year(date)::INT AS year, ticker, count(*) AS day_count,
       avg(daily_return) AS average_daily_return,
       stddev_samp(daily_return) * sqrt(252) AS annual_volatility
FROM current_returns GROUP BY 1, 2"""

MONTHLY_BARS_SQL = f"""{WITH_CURRENT_BARS}
SELECT ticker, date_trunc('month', date)::DATE AS month_start, count(*) AS day_count,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, {bigint_sum("volume")} AS volume,
       sum(daily_return) AS sum_daily_return,
       100 * (product(1 + daily_return / 100) - 1) AS compounded_return
FROM current_returns GROUP BY 1, 2"""

MOVING_AVERAGES_SQL = f"""{WITH_CURRENT_BARS},
closes AS (
    SELECT ticker, date, close, row_number() OVER ({_TICKER_DATE_WINDOW}) AS n,
           avg(close) OVER ({_TICKER_DATE_WINDOW} ROWS 19 PRECEDING) AS short,
           avg(close) OVER ({_TICKER_DATE_WINDOW} ROWS 49 PRECEDING) AS long
    FROM current_bars WHERE close IS NOT NULL),
smoothed AS (
    SELECT ticker, n, close AS smoothed_close FROM closes WHERE n = 1
    UNION ALL
    SELECT c.ticker, c.n, c.close * 2 / 21 + s.smoothed_close * 19 / 21
    FROM smoothed s JOIN closes c ON c.ticker = s.ticker AND c.n = s.n + 1)
SELECT ticker, date, close, CASE WHEN n >= 20 THEN short END AS average_close_20,
       CASE WHEN n >= 50 THEN long END AS average_close_50, smoothed_close
FROM closes JOIN smoothed USING (ticker, n)"""

MAX_DRAWDOWN_SQL = f"""{WITH_CURRENT_BARS},
totals AS (SELECT *, sum(daily_return) OVER ({_TICKER_DATE_WINDOW} {CUMULATIVE_FRAME}) AS total FROM current_returns),
peaks AS (SELECT *, greatest(max(total) OVER ({_TICKER_DATE_WINDOW} {CUMULATIVE_FRAME}), 0) AS peak FROM totals)
SELECT ticker, count(*) AS day_count, sum(daily_return) AS final_return,
       max(peak) AS peak_return, max(peak - total) AS max_drawdown
FROM peaks GROUP BY ticker"""

MARKET_BETA_SQL = f"""{WITH_CURRENT_BARS},
pairs AS (
    SELECT ticker, daily_return AS y, avg(daily_return) OVER (PARTITION BY date) AS x
    FROM current_returns)
SELECT ticker, count(*) AS day_count,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM pairs GROUP BY ticker"""

VOLUME_SPIKES_SQL = f"""{WITH_CURRENT_BARS},
recent AS (
    SELECT *, sum(volume) OVER earlier AS total, count(*) OVER earlier AS bars
    FROM current_bars WHERE volume >= 0
    WINDOW earlier AS ({_TICKER_DATE_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT ticker, date, volume, total / 20 AS baseline_volume,
       volume / (total / 20) AS volume_ratio, daily_return
FROM recent WHERE bars = 20 AND total > 0 AND volume::HUGEINT * 20 > total * 3"""

SECTOR_RETURNS_BY_MONTH_SQL = f"""{WITH_CURRENT_BARS}
SELECT coalesce(sector, 'not value') AS sector, date_trunc('month', date)::DATE AS month_start,
       count(DISTINCT ticker) AS ticker_count, avg(daily_return) AS average_daily_return,
       {bigint_sum("volume")} AS sum_volume, sum(close * volume) AS turnover
FROM current_bars LEFT JOIN companies USING (ticker) GROUP BY 1, 2"""

TOP_TRADED_CORRELATIONS_SQL = f"""{WITH_CURRENT_BARS},
leaders AS (
    SELECT ticker FROM current_returns GROUP BY ticker
    ORDER BY sum(close * volume) DESC NULLS LAST, ticker LIMIT 10),
pairs AS (
    SELECT a.ticker, b.ticker AS leader, a.daily_return AS x, b.daily_return AS y
    FROM current_returns a JOIN current_returns b USING (date)
    WHERE b.ticker IN (FROM leaders) AND a.ticker != b.ticker)
SELECT ticker, leader, count(*) AS day_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY 1, 2 HAVING count(*) >= 20"""

SPLIT_ADJUSTED_RETURNS_SQL = f"""{WITH_CURRENT_BARS},
splits AS (
    SELECT ticker, effective_date, old_shares / nullif(new_shares, 0) AS ratio FROM stock_splits
    WHERE new_shares > 0 AND old_shares > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, effective_date ORDER BY split_id DESC) = 1),
factors AS (
    SELECT b.ticker, date, close, volume, coalesce(product(ratio), 1) AS factor
    FROM current_bars b LEFT JOIN splits s ON s.ticker = b.ticker AND effective_date > date
    WHERE close > 0 GROUP BY 1, 2, 3, 4)
SELECT ticker, date, factor, close * factor AS adjusted_close, volume / factor AS adjusted_volume,
       (close * factor / lag(close * factor) OVER ({_TICKER_DATE_WINDOW}) - 1) * 100 AS close_return
FROM factors"""

ROLLING_VALUE_AT_RISK_SQL = f"""{WITH_CURRENT_BARS},
looked_back AS (
    SELECT ticker, date, daily_return,
           CASE WHEN count(*) OVER past = 250 THEN list_sort(list(daily_return) OVER past) END AS r
    FROM current_returns WINDOW past AS ({_TICKER_DATE_WINDOW} ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING))
SELECT ticker, date, daily_return, -r[3] AS value_at_risk,
       -(r[1] + r[2] + r[3]) / 3 AS expected_shortfall, daily_return < r[3] AS is_breach
FROM looked_back"""

SECTOR_PRICE_INDICES_SQL = f"""
WITH members AS (
    SELECT coalesce(sector, 'not value') AS sector, date, close_return,
           lag(adjusted_close * adjusted_volume) OVER ({_TICKER_DATE_WINDOW}) AS weight
    FROM ({SPLIT_ADJUSTED_RETURNS_SQL}) LEFT JOIN companies USING (ticker) QUALIFY weight > 0),
days AS (
    SELECT sector, date, count(*) AS member_count,
           sum(weight * close_return) / sum(weight) AS index_return
    FROM members GROUP BY GROUPING SETS ((sector, date), (date)))
SELECT *, 100 * product(1 + index_return / 100) OVER (PARTITION BY sector ORDER BY date)
          AS index_level
FROM days"""

SPLIT_EVENT_STUDY_SQL = f"""
WITH open_days AS (
    SELECT calendar_date AS date, row_number() OVER (ORDER BY calendar_date) AS number
    FROM market_calendar WHERE is_open),
events AS (
    SELECT * FROM stock_splits JOIN open_days ON date = effective_date
    WHERE new_shares > 0 AND old_shares > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, effective_date ORDER BY split_id DESC) = 1),
moves AS (
    SELECT ticker, number, close_return - avg(close_return) OVER (PARTITION BY date) AS abnormal
    FROM ({SPLIT_ADJUSTED_RETURNS_SQL}) JOIN open_days USING (date) WHERE close_return IS NOT NULL),
offsets AS (
    SELECT if(new_shares > old_shares, 'forward', 'reverse') AS kind,
           (m.number - e.number)::INT AS day_offset, count(*) AS event_count,
           avg(abnormal) AS average_abnormal_return
    FROM events e JOIN moves m USING (ticker)
    WHERE new_shares != old_shares AND abs(m.number - e.number) <= 10 GROUP BY 1, 2)
SELECT *, sum(average_abnormal_return) OVER (PARTITION BY kind ORDER BY day_offset)
          AS cumulative_abnormal_return
FROM offsets"""

TRADES_AGAINST_LAST_CLOSE_SQL = f"""{WITH_RETURNS}, {CLEAN_TRADES_CTE}
SELECT trade_id, t.ticker, price, bar_id, date AS close_date, close AS last_close,
       (price - close) / close * 100 AS deviation
FROM usable t LEFT JOIN (FROM prices WHERE close > 0) b
  ON b.ticker = t.ticker AND date < make_timestamp(epoch_us(traded_at))::DATE
 AND loaded_at <= traded_at
QUALIFY row_number() OVER (PARTITION BY trade_id
                           ORDER BY date DESC, loaded_at DESC, bar_id DESC) = 1"""

MOMENTUM_BACKTEST_SQL = f"""{WITH_RETURNS},
outcomes AS (
    SELECT date_trunc('month', date)::TIMESTAMP AS moment, ticker,
           sum((close - open) / nullif(open, 0) * 100) AS outcome
    FROM {bars_as_of_subquery("SELECT TIMESTAMP '9999-12-31' AS moment")} GROUP BY 1, 2),
signals AS (
    SELECT moment, ticker, sum((close - open) / open * 100) AS signal
    FROM {bars_as_of_subquery("SELECT DISTINCT moment FROM outcomes")}
    WHERE date_trunc('month', date) + INTERVAL 1 MONTH = moment AND open != 0 AND close IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 10),
holdings AS (
    SELECT *, 5 * (row_number() OVER (PARTITION BY moment ORDER BY round(signal, 6), ticker) - 1)
              // count(*) OVER (PARTITION BY moment) + 1 AS portfolio
    FROM signals LEFT JOIN outcomes USING (moment, ticker)),
earned AS (
    SELECT moment::DATE AS month_start, portfolio::INT AS portfolio, count(*) AS ticker_count,
           avg(signal) AS average_signal, avg(coalesce(outcome, 0)) AS portfolio_return
    FROM holdings GROUP BY 1, 2)
SELECT *, sum(portfolio_return) OVER (PARTITION BY portfolio ORDER BY month_start)
          AS cumulative_return
FROM earned"""

-- Return panel on the union calendar from each ticker's first bar, closes carried forward.
WITH cb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingested_at DESC) = 1),
cal AS (SELECT DISTINCT trade_date AS date FROM cb),
firsts AS (SELECT ticker, min(trade_date) AS first_date FROM cb GROUP BY ticker),
grid AS (SELECT f.ticker, c.date FROM firsts f JOIN cal c ON c.date >= f.first_date),
filled AS (
  SELECT g.ticker, g.date,
    last_value(cb.close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled
  FROM grid g LEFT JOIN cb ON cb.ticker = g.ticker AND cb.trade_date = g.date),
rets AS (
  SELECT ticker, date, close_filled,
    close_filled::DOUBLE / nullif(lag(close_filled) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret
  FROM filled)
SELECT ticker, date, close_filled, ret FROM rets
WHERE date IN (SELECT date FROM rets WHERE ret IS NOT NULL)

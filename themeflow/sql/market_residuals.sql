-- Window returns minus the date's equal-weight mean return.
WITH cb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingested_at DESC) = 1),
cal AS (SELECT DISTINCT trade_date AS date FROM cb),
firsts AS (SELECT ticker, min(trade_date) AS first_date FROM cb GROUP BY ticker),
grid AS (SELECT f.ticker, c.date FROM firsts f JOIN cal c ON c.date >= f.first_date),
filled AS (
  SELECT g.ticker, g.date,
    last_value(cb.close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM grid g LEFT JOIN cb ON cb.ticker = g.ticker AND cb.trade_date = g.date),
rets AS (SELECT ticker, date, c::DOUBLE / nullif(lag(c) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret FROM filled),
win AS (SELECT DISTINCT date FROM rets WHERE ret IS NOT NULL ORDER BY date DESC LIMIT 60),
inside AS (SELECT r.* FROM rets r JOIN win USING (date) WHERE r.ret IS NOT NULL)
SELECT ticker, date, ret, avg(ret) OVER (PARTITION BY date) AS market_return,
       ret - avg(ret) OVER (PARTITION BY date) AS residual
FROM inside

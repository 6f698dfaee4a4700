-- Last bar of each ticker with 20+ clean bars: rounded surges, five-row return on carried closes, close.
WITH cb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingested_at DESC) = 1),
m AS (
  SELECT ticker, trade_date, close,
    CASE WHEN count(close * volume) OVER w20 = 20 THEN (close * volume) / nullif(avg(close * volume) OVER w20, 0) END AS tv,
    CASE WHEN count(volume) OVER w20 = 20 THEN volume / nullif(avg(volume) OVER w20, 0) END AS vs,
    last_value(close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf,
    count(*) OVER (PARTITION BY ticker) AS n,
    row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn
  FROM cb
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date),
         w20 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
r AS (SELECT *, cf::DOUBLE / nullif(lag(cf, 5) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS ret_5d FROM m)
SELECT ticker, trade_date, round_even(tv, 2) AS tv_surge, round_even(vs, 2) AS vol_surge, ret_5d, close
FROM r WHERE rn = 1 AND n >= 20

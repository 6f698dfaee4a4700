-- Per clean bar: traded value, 20-row volume and value surges, return on the carried close, institutional ratio.
WITH cb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingested_at DESC) = 1),
cf AS (
  SELECT ticker, trade_date, investor, coalesce(net_value, buy_value - sell_value) AS net
  FROM flows
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date, investor ORDER BY ingested_at DESC) = 1),
fd AS (
  SELECT ticker, trade_date,
    max(CASE WHEN investor = 'institution' THEN net END) AS i,
    max(CASE WHEN investor = 'other_corporation' THEN net END) AS o,
    max(CASE WHEN investor = 'individual' THEN net END) AS p,
    max(CASE WHEN investor = 'foreign' THEN net END) AS f,
    max(CASE WHEN investor = 'total' THEN net END) AS t
  FROM cf GROUP BY ticker, trade_date),
fr AS (
  SELECT ticker, trade_date,
    (coalesce(i, 0) + coalesce(f, 0))::DOUBLE
      / nullif(coalesce(abs(i), 0) + coalesce(abs(o), 0) + coalesce(abs(p), 0) + coalesce(abs(f), 0) + coalesce(abs(t), 0), 0) AS net_ratio
  FROM fd),
bm AS (
  SELECT ticker, trade_date, close * volume AS trading_value,
    CASE WHEN count(volume) OVER w20 = 20 THEN volume / nullif(avg(volume) OVER w20, 0) END AS volume_surge,
    CASE WHEN count(close * volume) OVER w20 = 20 THEN (close * volume) / nullif(avg(close * volume) OVER w20, 0) END AS trading_value_surge,
    last_value(close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
      / nullif(last_value(close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1 AS daily_return
  FROM cb
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date),
         w20 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT bm.ticker, bm.trade_date, bm.trading_value, bm.volume_surge, bm.trading_value_surge, bm.daily_return, fr.net_ratio
FROM bm LEFT JOIN fr USING (ticker, trade_date)

WITH cb AS (
  SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingested_at DESC) = 1),
r AS (
  SELECT ticker, trade_date,
         last_value(close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
           / nullif(last_value(close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1 AS ret
  FROM cb WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
f AS (
  SELECT ticker, trade_date, CASE WHEN count(ret) OVER w = 5 THEN sum(ret) OVER w END AS fwd
  FROM r WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)),
cf AS (
  SELECT ticker, trade_date, investor, coalesce(net_value, buy_value - sell_value) AS net
  FROM flows QUALIFY row_number() OVER (PARTITION BY ticker, trade_date, investor ORDER BY ingested_at DESC) = 1),
sizes AS (
  SELECT ticker, trade_date, sum(abs(net)) AS size FROM cf
  WHERE investor IN ('institution', 'other_corporation', 'individual', 'foreign', 'total') GROUP BY ALL),
compared AS (SELECT * FROM f JOIN sizes USING (ticker, trade_date) WHERE fwd IS NOT NULL AND size > 0),
base AS (SELECT avg(fwd) AS base_return, avg((fwd >= 0.03)::INT) AS base_share FROM compared),
heavy AS (
  SELECT investor, count(*) AS days, avg(fwd) AS mean_return, avg((fwd >= 0.03)::INT) AS surge_share
  FROM compared JOIN cf USING (ticker, trade_date) WHERE net / size >= 0.05 GROUP BY investor)
SELECT t.investor, t.name_ko, coalesce(days, 0) AS days, mean_return, surge_share, base_return, base_share
FROM investor_types t LEFT JOIN heavy h ON t.investor = h.investor CROSS JOIN base WHERE t.investor <> 'total'

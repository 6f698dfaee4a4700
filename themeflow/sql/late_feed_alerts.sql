WITH arrived AS (
  SELECT dataset, ticker, trade_date, min(ingested_at) AS arrived_at
  FROM (SELECT 'bars' AS dataset, ticker, trade_date, ingested_at FROM bars
        UNION ALL SELECT 'flows', ticker, trade_date, ingested_at FROM flows)
  GROUP BY ALL),
ends AS (SELECT ticker, max(trade_date) AS last_date FROM arrived GROUP BY ticker),
listed AS (SELECT DISTINCT ticker FROM listings WHERE as_of = (SELECT max(as_of) FROM listings)),
spans AS (
  SELECT a.dataset, a.ticker, min(a.trade_date) AS first_date,
         CASE WHEN a.ticker IN (SELECT ticker FROM listed) THEN (SELECT max(trade_date) FROM arrived) ELSE max(e.last_date) END AS until
  FROM arrived a JOIN ends e USING (ticker) GROUP BY a.dataset, a.ticker),
due AS (
  SELECT s.dataset, s.ticker, d.trade_date
  FROM spans s JOIN (SELECT DISTINCT trade_date FROM arrived) d ON d.trade_date BETWEEN s.first_date AND s.until)
SELECT dataset, ticker, trade_date, arrived_at
FROM due LEFT JOIN arrived USING (dataset, ticker, trade_date)
WHERE arrived_at IS NULL OR arrived_at >= CAST(trade_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'

-- First collection run for the deduplicated, trimmed watchlist tickers.
WITH u AS (SELECT DISTINCT regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS ticker FROM watchlist
           WHERE length(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) > 0),
p AS (SELECT ticker, count(*) AS n FROM bars WHERE trade_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' GROUP BY ticker),
f AS (SELECT ticker, count(*) AS n FROM flows WHERE trade_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' GROUP BY ticker)
SELECT u.ticker, 'prices' AS dataset, CASE WHEN p.n > 0 THEN 'stored' ELSE 'pending' END AS status, CAST(coalesce(p.n, 0) AS BIGINT) AS rows_written
FROM u LEFT JOIN p USING (ticker)
UNION ALL
SELECT u.ticker, 'investor', CASE WHEN f.n > 0 THEN 'stored' ELSE 'pending' END, CAST(coalesce(f.n, 0) AS BIGINT)
FROM u LEFT JOIN f USING (ticker)

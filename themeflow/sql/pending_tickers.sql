-- Universe tickers absent from landed prices or flows, per dataset.
WITH u AS (SELECT DISTINCT ticker FROM listings WHERE as_of = DATE '2024-12-29' AND market IN ('KOSPI', 'KOSDAQ'))
SELECT ticker, 'prices' AS dataset FROM u WHERE ticker NOT IN (SELECT ticker FROM bars)
UNION ALL
SELECT ticker, 'investor' AS dataset FROM u WHERE ticker NOT IN (SELECT ticker FROM flows)

-- KOSPI listings of 2024-12-29 in ticker order, then KOSDAQ ones, numbered from 1.
SELECT CAST(row_number() OVER (ORDER BY CASE market WHEN 'KOSPI' THEN 0 ELSE 1 END, ticker) AS INTEGER) AS position, ticker, market
FROM listings
WHERE as_of = DATE '2024-12-29' AND market IN ('KOSPI', 'KOSDAQ')

-- Trimmed watchlist tickers with their latest listed name, else the ticker.
WITH codes AS (SELECT DISTINCT regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS ticker FROM watchlist),
names AS (
  SELECT ticker, name FROM listings WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY as_of DESC, name) = 1)
SELECT c.ticker, coalesce(n.name, c.ticker) AS name
FROM codes c LEFT JOIN names n USING (ticker) WHERE length(c.ticker) > 0

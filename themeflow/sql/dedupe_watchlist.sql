-- Trimmed watchlist tickers at their first position, ranked by it.
WITH codes AS (SELECT regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS ticker, position FROM watchlist),
firsts AS (SELECT ticker, min(position) AS position FROM codes WHERE length(ticker) > 0 GROUP BY ticker)
SELECT ticker, position, CAST(row_number() OVER (ORDER BY position, ticker) AS INTEGER) AS rank FROM firsts

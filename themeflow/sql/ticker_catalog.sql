-- Distinct tickers with stored prices.
SELECT DISTINCT ticker FROM bars

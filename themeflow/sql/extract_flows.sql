-- Clean investor rows of the universe tickers inside the collection window, missing nets filled.
SELECT ticker, trade_date, investor, buy_value, sell_value, coalesce(net_value, buy_value - sell_value) AS net_value
FROM flows
WHERE trade_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
  AND ticker IN (SELECT ticker FROM listings WHERE as_of = DATE '2024-12-29' AND market IN ('KOSPI', 'KOSDAQ'))
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date, investor ORDER BY ingested_at DESC) = 1

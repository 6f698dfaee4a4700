-- Clean bars of the KOSPI and KOSDAQ tickers listed on 2024-12-29, trade dates in 2022-01-01 .. 2024-12-31.
SELECT ticker, trade_date, open, high, low, close, volume, trading_value, change_rate, ingested_at
FROM bars
WHERE trade_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
  AND ticker IN (SELECT ticker FROM listings WHERE as_of = DATE '2024-12-29' AND market IN ('KOSPI', 'KOSDAQ'))
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingested_at DESC) = 1

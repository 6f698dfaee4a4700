-- Clean bars: the latest delivery per ticker and session.
SELECT ticker, trade_date, open, high, low, close, volume, trading_value, change_rate, ingested_at
FROM bars
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingested_at DESC) = 1

-- Top-level investor nets per ticker-day from the latest deliveries, a missing net filled as buy - sell.
WITH cf AS (
  SELECT ticker, trade_date, investor, coalesce(net_value, buy_value - sell_value) AS net
  FROM flows
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date, investor ORDER BY ingested_at DESC) = 1)
SELECT ticker, trade_date,
  max(CASE WHEN investor = 'institution' THEN net END) AS institution,
  max(CASE WHEN investor = 'other_corporation' THEN net END) AS other_corporation,
  max(CASE WHEN investor = 'individual' THEN net END) AS individual,
  max(CASE WHEN investor = 'foreign' THEN net END) AS "foreign",
  max(CASE WHEN investor = 'total' THEN net END) AS total
FROM cf GROUP BY ticker, trade_date

-- Clean bars breaking price and volume rules, with the broken rules in order; halts break none.
WITH cb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingested_at DESC) = 1),
checked AS (
  SELECT ticker, trade_date,
    CASE WHEN coalesce(volume = 0 AND open = 0 AND high = 0 AND low = 0, false) THEN []::VARCHAR[]
    ELSE list_filter([
      CASE WHEN close IS NULL THEN 'null_close' END,
      CASE WHEN volume IS NULL THEN 'null_volume' END,
      CASE WHEN coalesce(open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0, false) THEN 'negative' END,
      CASE WHEN coalesce(volume > 0 AND close IS NOT NULL
                         AND NOT (low <= least(open, close) AND greatest(open, close) <= high), false) THEN 'range' END
    ], lambda x: x IS NOT NULL) END AS reasons
  FROM cb)
SELECT ticker, trade_date, reasons FROM checked WHERE len(reasons) > 0

-- Each priced ticker with its name on the latest named snapshot (smallest name on ties), else the ticker.
WITH names AS (
  SELECT ticker, name FROM listings WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY as_of DESC, name) = 1)
SELECT t.ticker, coalesce(n.name, t.ticker) AS name
FROM (SELECT DISTINCT ticker FROM bars) t LEFT JOIN names n USING (ticker)

WITH sessions AS (
  SELECT d, row_number() OVER (ORDER BY d) AS n
  FROM (SELECT trade_date AS d FROM bars UNION SELECT trade_date FROM flows)),
have AS (
  SELECT DISTINCT ticker, 'bars' AS dataset, trade_date AS d FROM bars
  UNION ALL SELECT DISTINCT ticker, 'flows', trade_date FROM flows),
spans AS (
  SELECT ticker, min(d) AS lo,
         CASE WHEN ticker IN (SELECT ticker FROM listings WHERE as_of = (SELECT max(as_of) FROM listings))
              THEN (SELECT max(d) FROM sessions) ELSE max(d) END AS hi
  FROM have GROUP BY ticker),
missing AS (
  SELECT s.ticker, t.dataset, c.d, c.n - row_number() OVER (PARTITION BY s.ticker, t.dataset ORDER BY c.n) AS run
  FROM spans s CROSS JOIN (VALUES ('bars'), ('flows')) t(dataset) JOIN sessions c ON c.d BETWEEN s.lo AND s.hi
  ANTI JOIN have h ON h.ticker = s.ticker AND h.dataset = t.dataset AND h.d = c.d)
SELECT ticker, dataset, min(d) AS start_date, max(d) AS end_date, count(*) AS sessions
FROM missing GROUP BY ticker, dataset, run

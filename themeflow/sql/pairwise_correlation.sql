-- Residual correlation over shared window dates for every ticker pair, 0 when undefined.
WITH cb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingested_at DESC) = 1),
cal AS (SELECT DISTINCT trade_date AS date FROM cb),
firsts AS (SELECT ticker, min(trade_date) AS first_date FROM cb GROUP BY ticker),
grid AS (SELECT f.ticker, c.date FROM firsts f JOIN cal c ON c.date >= f.first_date),
filled AS (
  SELECT g.ticker, g.date,
    last_value(cb.close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM grid g LEFT JOIN cb ON cb.ticker = g.ticker AND cb.trade_date = g.date),
rets AS (SELECT ticker, date, c::DOUBLE / nullif(lag(c) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret FROM filled),
win AS (SELECT DISTINCT date FROM rets WHERE ret IS NOT NULL ORDER BY date DESC LIMIT 60),
inside AS (SELECT r.* FROM rets r JOIN win USING (date) WHERE r.ret IS NOT NULL),
res AS (SELECT ticker, date, ret - avg(ret) OVER (PARTITION BY date) AS x FROM inside),
tickers AS (SELECT DISTINCT ticker FROM rets),
pairs AS (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b FROM tickers a JOIN tickers b ON a.ticker < b.ticker),
common AS (
  SELECT ra.ticker AS ticker_a, rb.ticker AS ticker_b, count(*) AS n,
    min(ra.x) AS amin, max(ra.x) AS amax, min(rb.x) AS bmin, max(rb.x) AS bmax, corr(ra.x, rb.x) AS r
  FROM res ra JOIN res rb ON ra.date = rb.date AND ra.ticker < rb.ticker
  GROUP BY ra.ticker, rb.ticker),
scored AS (
  SELECT p.ticker_a, p.ticker_b, coalesce(c.n, 0) AS n_common,
    CASE WHEN coalesce(c.n, 0) >= 2 AND c.amin < c.amax AND c.bmin < c.bmax AND isfinite(c.r) THEN c.r ELSE 0.0 END AS correlation
  FROM pairs p LEFT JOIN common c USING (ticker_a, ticker_b))
SELECT ticker_a, ticker_b, CAST(n_common AS BIGINT) AS n_common, correlation, greatest(1 - correlation, 0.0) AS distance
FROM scored

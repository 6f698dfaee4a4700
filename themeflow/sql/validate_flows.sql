-- Ticker-days whose latest flow rows break a consistency rule, with the broken rules in order.
WITH cf AS (
  SELECT * FROM flows
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date, investor ORDER BY ingested_at DESC) = 1),
day AS (
  SELECT ticker, trade_date,
    bool_or(net_value IS NOT NULL AND net_value <> buy_value - sell_value) AS bad_net,
    coalesce(sum(CASE WHEN investor IN ('financial_investment', 'insurance', 'investment_trust', 'private_equity', 'bank', 'other_financial', 'pension_fund') THEN buy_value END), 0) AS sub_buy,
    coalesce(sum(CASE WHEN investor IN ('financial_investment', 'insurance', 'investment_trust', 'private_equity', 'bank', 'other_financial', 'pension_fund') THEN sell_value END), 0) AS sub_sell,
    coalesce(sum(CASE WHEN investor IN ('institution', 'other_corporation', 'individual', 'foreign') THEN buy_value END), 0) AS part_buy,
    coalesce(sum(CASE WHEN investor IN ('institution', 'other_corporation', 'individual', 'foreign') THEN sell_value END), 0) AS part_sell,
    max(CASE WHEN investor = 'institution' THEN buy_value END) AS inst_buy,
    max(CASE WHEN investor = 'institution' THEN sell_value END) AS inst_sell,
    max(CASE WHEN investor = 'total' THEN buy_value END) AS total_buy,
    max(CASE WHEN investor = 'total' THEN sell_value END) AS total_sell,
    count(DISTINCT CASE WHEN investor IN ('institution', 'other_corporation', 'individual', 'foreign', 'total') THEN investor END) AS top_levels
  FROM cf GROUP BY ticker, trade_date),
checked AS (
  SELECT ticker, trade_date, list_filter([
      CASE WHEN bad_net THEN 'net' END,
      CASE WHEN coalesce(inst_buy <> sub_buy OR inst_sell <> sub_sell, false) THEN 'institution' END,
      CASE WHEN coalesce(total_buy <> part_buy OR total_sell <> part_sell, false) THEN 'total' END,
      CASE WHEN coalesce(total_buy <> total_sell, false) THEN 'balance' END,
      CASE WHEN top_levels < 5 THEN 'missing' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM day)
SELECT ticker, trade_date, reasons FROM checked WHERE len(reasons) > 0

SELECT strftime(settlement_date, '%Y-%W') AS settle_week, min(settlement_date) AS first_settlement,
  max(settlement_date) AS last_settlement, count(*)::BIGINT AS trade_count, count(DISTINCT symbol)::BIGINT AS metal_count,
  coalesce(sum(CASE WHEN buy_sell = 'Buy' THEN notional_usd END), 0)::DECIMAL(28,2) AS cash_out_usd,
  coalesce(sum(CASE WHEN buy_sell = 'Sell' THEN notional_usd END), 0)::DECIMAL(28,2) AS cash_in_usd,
  (cash_in_usd - cash_out_usd)::DECIMAL(28,2) AS net_cash_usd
FROM trades WHERE status IN ('Confirmed', 'Pending') AND settlement_date >= DATE '2024-12-31'
GROUP BY 1

SELECT DATE '2024-12-31' AS as_of_date, book_id, desk, metal, symbol, unit,
  sum(CASE WHEN buy_sell = 'Buy' THEN quantity ELSE -quantity END)::DECIMAL(28,4) AS net_quantity,
  sum(CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END)::DECIMAL(28,2) AS total_cost_usd,
  CASE WHEN net_quantity <> 0 THEN round(total_cost_usd::DECIMAL(38,10) / net_quantity, 4) ELSE 0 END::DECIMAL(28,4) AS avg_cost_usd,
  count(*)::BIGINT AS trade_count,
  CASE WHEN net_quantity > 0 THEN 'Long' WHEN net_quantity < 0 THEN 'Short' ELSE 'Flat' END AS long_short
FROM trades WHERE status <> 'Cancelled' AND trade_date <= DATE '2024-12-31'
GROUP BY book_id, desk, metal, symbol, unit

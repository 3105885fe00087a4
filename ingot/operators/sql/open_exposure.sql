SELECT t.symbol, m.metal_name,
  coalesce(sum(CASE WHEN buy_sell = 'Buy' THEN notional_usd END), 0)::DECIMAL(28,2) AS gross_long_usd,
  coalesce(sum(CASE WHEN buy_sell = 'Sell' THEN notional_usd END), 0)::DECIMAL(28,2) AS gross_short_usd,
  (gross_long_usd - gross_short_usd)::DECIMAL(28,2) AS net_exposure_usd,
  count(*)::BIGINT AS trade_count
FROM trades t JOIN metals m ON t.symbol = m.symbol
WHERE status IN ('Confirmed', 'Pending')
GROUP BY t.symbol, m.metal_name

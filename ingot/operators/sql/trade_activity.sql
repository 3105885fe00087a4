SELECT strftime(trade_date, '%Y-%m') AS trade_month, m.asset_class, m.metal_name, buy_sell, trade_type,
  count(*)::BIGINT AS trade_count, round(sum(quantity), 2)::DECIMAL(28,2) AS total_quantity,
  ((sign(sum(quantity)) * ((2 * abs((sum(quantity) * 10000)::HUGEINT) + count(quantity) * 100) // (2 * count(quantity) * 100)))::DECIMAL(38,0) * 0.01)::DECIMAL(28,2) AS avg_quantity, round(sum(notional_usd), 2)::DECIMAL(28,2) AS total_notional_usd,
  ((sign(sum(notional_usd)) * ((2 * abs((sum(notional_usd) * 100)::HUGEINT) + count(notional_usd) * 1) // (2 * count(notional_usd) * 1)))::DECIMAL(38,0) * 0.01::DECIMAL(28,2)) AS avg_notional_usd
FROM trades t JOIN metals m ON t.symbol = m.symbol WHERE status <> 'Cancelled'
GROUP BY 1, 2, 3, 4, 5

SELECT strftime(trade_date, '%Y-%m') AS trade_month, desk, buy_sell, count(*)::BIGINT AS trade_count,
  round(sum(notional_usd), 2)::DECIMAL(28,2) AS total_notional_usd,
  ((sign(sum(notional_usd)) * ((2 * abs((sum(notional_usd) * 100)::HUGEINT) + count(notional_usd) * 1) // (2 * count(notional_usd) * 1)))::DECIMAL(38,0) * 0.01::DECIMAL(28,2)) AS avg_notional_usd
FROM trades WHERE status <> 'Cancelled' GROUP BY 1, 2, 3

SELECT counterparty, count(*)::BIGINT AS trade_count, count(DISTINCT symbol)::BIGINT AS metal_count,
  count(DISTINCT book_id)::BIGINT AS book_count, sum(notional_usd)::DECIMAL(28,2) AS gross_exposure_usd,
  sum(CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END)::DECIMAL(28,2) AS net_exposure_usd,
  ((sign(sum(notional_usd)) * ((2 * abs((sum(notional_usd) * 100)::HUGEINT) + count(notional_usd) * 1) // (2 * count(notional_usd) * 1)))::DECIMAL(38,0) * 0.01::DECIMAL(28,2)) AS avg_trade_usd,
  max(notional_usd) AS largest_trade_usd
FROM trades WHERE status IN ('Confirmed', 'Pending') GROUP BY counterparty

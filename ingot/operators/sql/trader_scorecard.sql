SELECT trader, book_id, count(DISTINCT symbol)::BIGINT AS metal_count, count(*)::BIGINT AS trade_count,
  sum(notional_usd)::DECIMAL(28,2) AS total_notional_usd,
  ((sign(sum(notional_usd)) * ((2 * abs((sum(notional_usd) * 100)::HUGEINT) + count(notional_usd) * 1) // (2 * count(notional_usd) * 1)))::DECIMAL(38,0) * 0.01::DECIMAL(28,2)) AS avg_notional_usd,
  count_if(status = 'Confirmed')::BIGINT AS confirmed, count_if(status = 'Pending')::BIGINT AS pending,
  count_if(status = 'Settled')::BIGINT AS settled, count_if(status = 'Cancelled')::BIGINT AS cancelled
FROM trades GROUP BY trader, book_id

SELECT count(*)::BIGINT AS active_trade_count, coalesce(sum(notional_usd), 0)::DECIMAL(28,2) AS total_notional_usd,
  CASE WHEN count(*) > 0 THEN (coalesce(sum(notional_usd), 0) / count(*))::DOUBLE ELSE 0.0 END AS avg_trade_usd,
  max(notional_usd) AS largest_trade_usd
FROM trades WHERE status <> 'Cancelled'

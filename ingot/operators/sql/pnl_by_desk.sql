WITH a AS (
  SELECT desk, coalesce(sum(mtm_value_usd), 0)::DECIMAL(28,2) AS total_mtm_usd,
    coalesce(sum(cost_basis_usd), 0)::DECIMAL(28,2) AS total_cost_usd,
    coalesce(sum(unrealised_pnl), 0)::DECIMAL(28,2) AS total_pnl_usd, count(*)::BIGINT AS position_count,
    count_if(long_short = 'Long')::BIGINT AS long_count, count_if(long_short = 'Short')::BIGINT AS short_count
  FROM pnl WHERE desk IS NOT NULL GROUP BY desk)
SELECT desk, total_mtm_usd, total_cost_usd, total_pnl_usd,
  CASE WHEN total_cost_usd <> 0 THEN (total_pnl_usd * 100 / abs(total_cost_usd))::DOUBLE ELSE 0.0 END AS pnl_pct,
  position_count, long_count, short_count FROM a

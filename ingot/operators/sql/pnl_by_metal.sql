WITH a AS (
  SELECT metal, symbol, coalesce(sum(mtm_value_usd), 0)::DECIMAL(28,2) AS total_mtm_usd,
    coalesce(sum(cost_basis_usd), 0)::DECIMAL(28,2) AS total_cost_usd,
    coalesce(sum(unrealised_pnl), 0)::DECIMAL(28,2) AS total_pnl_usd, count(*)::BIGINT AS position_count
  FROM pnl WHERE metal IS NOT NULL AND symbol IS NOT NULL GROUP BY metal, symbol)
SELECT *, CASE WHEN total_cost_usd <> 0 THEN round(total_pnl_usd * 100 / abs(total_cost_usd), 2)::DOUBLE ELSE 0.0 END AS pnl_pct,
  CASE WHEN total_pnl_usd >= 0 THEN 'Gain' ELSE 'Loss' END AS direction FROM a

WITH a AS (
  SELECT sum(unrealised_pnl)::DECIMAL(28,2) AS total_pnl_usd,
    sum(mtm_value_usd)::DECIMAL(28,2) AS total_mtm_usd,
    sum(cost_basis_usd)::DECIMAL(28,2) AS total_cost_usd,
    sum(CASE WHEN desk = 'Precious Metals' THEN unrealised_pnl END)::DECIMAL(28,2) AS precious_pnl_usd,
    sum(CASE WHEN desk = 'Base Metals' THEN unrealised_pnl END)::DECIMAL(28,2) AS base_pnl_usd,
    count(*) FILTER (WHERE unrealised_pnl > 0)::BIGINT AS winning_positions,
    count(*) FILTER (WHERE unrealised_pnl < 0)::BIGINT AS losing_positions
  FROM pnl),
t AS (
  SELECT *, abs(total_pnl_usd) AS mag,
    CASE WHEN abs(total_pnl_usd) >= 1000000 THEN round(abs(total_pnl_usd) * 0.000001, 2)::DECIMAL(38,2)::VARCHAR || 'M'
         WHEN abs(total_pnl_usd) >= 1000 THEN round(abs(total_pnl_usd) * 0.001, 1)::DECIMAL(38,1)::VARCHAR || 'K'
         ELSE round(abs(total_pnl_usd), 2)::DECIMAL(38,2)::VARCHAR END AS txt
  FROM a)
SELECT total_pnl_usd, total_mtm_usd, total_cost_usd,
  CASE WHEN total_cost_usd <> 0 THEN (total_pnl_usd * 100 / abs(total_cost_usd))::DOUBLE ELSE 0.0 END AS portfolio_pnl_pct,
  precious_pnl_usd, base_pnl_usd, winning_positions, losing_positions,
  CASE WHEN winning_positions + losing_positions > 0
       THEN (winning_positions * 100.0 / (winning_positions + losing_positions))::DOUBLE ELSE 0.0 END AS win_rate_pct,
  CASE WHEN total_pnl_usd < 0 THEN '($' || txt || ')' ELSE '$' || txt END AS pnl_display,
  CASE WHEN total_pnl_usd >= 0 THEN 1 ELSE -1 END::INTEGER AS pnl_colour
FROM t

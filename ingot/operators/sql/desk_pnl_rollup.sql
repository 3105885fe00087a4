SELECT b.desk, count(DISTINCT p.book_id)::BIGINT AS book_count, count(DISTINCT p.symbol)::BIGINT AS metal_count,
  sum(mtm_value_usd)::DECIMAL(28,2) AS total_mtm_usd, sum(cost_basis_usd)::DECIMAL(28,2) AS total_cost_usd,
  sum(unrealised_pnl)::DECIMAL(28,2) AS total_pnl_usd,
  CASE WHEN sum(cost_basis_usd) <> 0 THEN round(sum(unrealised_pnl) * 100 / abs(sum(cost_basis_usd)), 4)::DOUBLE END AS pnl_pct,
  count_if(unrealised_pnl > 0)::BIGINT AS winning_positions, count_if(unrealised_pnl < 0)::BIGINT AS losing_positions
FROM (SELECT * FROM pnl WHERE pnl_date = (SELECT max(pnl_date) FROM pnl)) p JOIN books b ON p.book_id = b.book_id GROUP BY b.desk

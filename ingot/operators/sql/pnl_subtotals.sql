SELECT CASE grouping(desk, book_id, symbol) WHEN 0 THEN 'position' WHEN 1 THEN 'book' WHEN 3 THEN 'desk' ELSE 'firm' END AS level,
  desk, book_id, symbol, sum(mtm_value_usd)::DECIMAL(28,2) AS mtm_value_usd, sum(cost_basis_usd)::DECIMAL(28,2) AS cost_basis_usd,
  sum(unrealised_pnl)::DECIMAL(28,2) AS unrealised_pnl,
  CASE WHEN sum(cost_basis_usd) <> 0 THEN (sum(unrealised_pnl) / abs(sum(cost_basis_usd)))::DOUBLE END AS pnl_ratio
FROM (SELECT * FROM pnl WHERE pnl_date = (SELECT max(pnl_date) FROM pnl)) p GROUP BY ROLLUP (desk, book_id, symbol)

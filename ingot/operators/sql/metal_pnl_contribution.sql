SELECT p.symbol, m.metal_name, m.asset_class, m.unit, round(sum(net_quantity), 2)::DECIMAL(28,2) AS net_quantity,
  round(avg(spot_price_usd), 4)::DOUBLE AS avg_spot, sum(mtm_value_usd)::DECIMAL(28,2) AS total_mtm_usd,
  sum(unrealised_pnl)::DECIMAL(28,2) AS total_pnl_usd,
  CASE WHEN sum(cost_basis_usd) <> 0 THEN round(sum(unrealised_pnl) * 100 / abs(sum(cost_basis_usd)), 4)::DOUBLE END AS pnl_pct,
  count_if(net_quantity > 0)::BIGINT AS long_books, count_if(net_quantity < 0)::BIGINT AS short_books
FROM (SELECT * FROM pnl WHERE pnl_date = (SELECT max(pnl_date) FROM pnl)) p JOIN metals m ON p.symbol = m.symbol GROUP BY 1, 2, 3, 4

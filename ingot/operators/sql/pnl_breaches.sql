SELECT pnl_date, book_id, symbol, cost_basis_usd, unrealised_pnl,
  CASE WHEN cost_basis_usd <> 0 THEN (unrealised_pnl * 100 / abs(cost_basis_usd))::DOUBLE END AS pnl_pct_of_cost
FROM (SELECT * FROM pnl WHERE pnl_date = (SELECT max(pnl_date) FROM pnl)) p WHERE abs(unrealised_pnl) * 100 > 10 * abs(cost_basis_usd)

SELECT pnl_date, book_id, symbol, mtm_value_usd, cost_basis_usd, unrealised_pnl,
  (unrealised_pnl - (mtm_value_usd - cost_basis_usd))::DECIMAL(20,2) AS difference_usd
FROM pnl WHERE abs(unrealised_pnl - (mtm_value_usd - cost_basis_usd)) > 1.00

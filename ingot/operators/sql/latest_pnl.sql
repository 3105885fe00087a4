SELECT p.pnl_date, b.desk, p.book_id, p.symbol, m.metal_name, m.asset_class, m.unit, p.net_quantity, p.spot_price_usd,
  p.mtm_value_usd, p.cost_basis_usd, p.unrealised_pnl, p.pnl_pct,
  CASE WHEN p.unrealised_pnl > 0 THEN 'Gain' WHEN p.unrealised_pnl < 0 THEN 'Loss' WHEN p.unrealised_pnl = 0 THEN 'Flat' END AS pnl_direction
FROM (SELECT * FROM pnl WHERE pnl_date = (SELECT max(pnl_date) FROM pnl)) p JOIN books b ON p.book_id = b.book_id JOIN metals m ON p.symbol = m.symbol

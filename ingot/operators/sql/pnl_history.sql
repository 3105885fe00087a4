WITH days AS (
  SELECT d::DATE AS as_of_date
  FROM generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS s(d)
  WHERE isodow(d) <= 5),
pos AS (
  SELECT d.as_of_date, t.book_id, t.desk, t.metal, t.symbol, t.unit,
    sum(CASE WHEN t.buy_sell = 'Buy' THEN t.quantity ELSE -t.quantity END)::DECIMAL(28,4) AS net_quantity,
    sum(CASE WHEN t.buy_sell = 'Buy' THEN t.notional_usd ELSE -t.notional_usd END)::DECIMAL(28,2) AS total_cost_usd
  FROM days d JOIN trades t ON t.trade_date <= d.as_of_date
  WHERE t.status <> 'Cancelled'
  GROUP BY d.as_of_date, t.book_id, t.desk, t.metal, t.symbol, t.unit),
v AS (
  SELECT p.as_of_date AS pnl_date, p.book_id, p.desk, p.metal, p.symbol, p.unit, p.net_quantity,
    h.spot_price AS spot_price_usd,
    round(p.net_quantity::DECIMAL(19,4) * h.spot_price, 2)::DECIMAL(28,2) AS mtm_value_usd,
    p.total_cost_usd::DECIMAL(28,2) AS cost_basis_usd,
    CASE WHEN p.net_quantity > 0 THEN 'Long' ELSE 'Short' END AS long_short
  FROM pos p JOIN price_history h ON h.price_date = p.as_of_date AND h.symbol = p.symbol
  WHERE p.net_quantity <> 0)
SELECT pnl_date, book_id, desk, metal, symbol, unit, net_quantity, spot_price_usd, mtm_value_usd, cost_basis_usd,
  (mtm_value_usd - cost_basis_usd)::DECIMAL(28,2) AS unrealised_pnl,
  CASE WHEN cost_basis_usd <> 0 THEN round((mtm_value_usd - cost_basis_usd) * 100 / abs(cost_basis_usd), 4)::DOUBLE ELSE 0.0 END AS pnl_pct,
  long_short
FROM v

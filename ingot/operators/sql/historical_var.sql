WITH valued AS (
  WITH pos AS (
  SELECT DATE '2024-12-31' AS as_of_date, book_id, desk, metal, symbol, unit,
    sum(CASE WHEN buy_sell = 'Buy' THEN quantity ELSE -quantity END)::DECIMAL(28,4) AS net_quantity,
    sum(CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END)::DECIMAL(28,2) AS total_cost_usd,
    CASE WHEN net_quantity <> 0 THEN round(total_cost_usd::DECIMAL(38,10) / net_quantity, 4) ELSE 0 END::DECIMAL(28,4) AS avg_cost_usd,
    count(*)::BIGINT AS trade_count,
    CASE WHEN net_quantity > 0 THEN 'Long' WHEN net_quantity < 0 THEN 'Short' ELSE 'Flat' END AS long_short
  FROM trades WHERE status <> 'Cancelled' AND trade_date <= DATE '2024-12-31'
  GROUP BY book_id, desk, metal, symbol, unit),
  v AS (
    SELECT p.as_of_date AS pnl_date, p.book_id, p.desk, p.metal, p.symbol, p.unit, p.net_quantity,
      h.spot_price AS spot_price_usd,
      round(p.net_quantity::DECIMAL(19,4) * h.spot_price, 2)::DECIMAL(28,2) AS mtm_value_usd,
      p.total_cost_usd::DECIMAL(28,2) AS cost_basis_usd, p.long_short
    FROM pos p JOIN price_history h ON h.price_date = p.as_of_date AND h.symbol = p.symbol
    WHERE p.long_short <> 'Flat')
  SELECT pnl_date, book_id, desk, metal, symbol, unit, net_quantity, spot_price_usd, mtm_value_usd, cost_basis_usd,
    (mtm_value_usd - cost_basis_usd)::DECIMAL(28,2) AS unrealised_pnl,
    CASE WHEN cost_basis_usd <> 0 THEN round((mtm_value_usd - cost_basis_usd) * 100 / abs(cost_basis_usd), 4)::DOUBLE ELSE 0.0 END AS pnl_pct,
    long_short
  FROM v
),
scoped AS (SELECT desk AS scope, symbol, mtm_value_usd FROM valued UNION ALL SELECT 'Firm', symbol, mtm_value_usd FROM valued),
moves AS (
  SELECT * FROM (SELECT symbol, price_date,
    spot_price::DOUBLE / lag(spot_price) OVER (PARTITION BY symbol ORDER BY price_date)::DOUBLE - 1 AS move FROM price_history)
  WHERE move IS NOT NULL AND price_date <= DATE '2024-12-31'),
scenarios AS (
  SELECT price_date FROM moves WHERE symbol IN (SELECT symbol FROM valued)
  GROUP BY price_date HAVING count(*) = (SELECT count(DISTINCT symbol) FROM valued)),
losses AS (
  SELECT scope, price_date, -sum(mtm_value_usd::DOUBLE * move) AS loss
  FROM scoped JOIN moves USING (symbol) JOIN scenarios USING (price_date) GROUP BY scope, price_date),
risk AS (
  SELECT a.scope, min(a.loss) AS var FROM losses a
  WHERE 100 * (SELECT count(*) FROM losses b WHERE b.scope = a.scope AND b.loss > a.loss)
        <= (SELECT count(*) FROM losses b WHERE b.scope = a.scope) GROUP BY a.scope)
SELECT s.scope, (SELECT count(*) FROM scenarios)::BIGINT AS scenario_count, sum(s.mtm_value_usd)::DECIMAL(38,2) AS mtm_value_usd,
  any_value(r.var) AS value_at_risk_usd,
  (SELECT avg(loss) FROM losses l WHERE l.scope = s.scope AND l.loss >= any_value(r.var)) AS expected_shortfall_usd
FROM scoped s LEFT JOIN risk r ON r.scope = s.scope GROUP BY s.scope

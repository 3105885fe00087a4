WITH days AS (
  SELECT d::DATE AS d FROM range(DATE '2023-01-02', DATE '2025-01-01', INTERVAL 1 DAY) r(d) WHERE isodow(d) < 6),
held AS (
  SELECT d, desk, symbol, sum(CASE WHEN buy_sell = 'Buy' THEN quantity ELSE -quantity END)::DECIMAL(19,4) AS qty
  FROM days JOIN trades ON trade_date <= d AND status <> 'Cancelled' GROUP BY d, book_id, metal, desk, unit, symbol),
valued AS (
  SELECT d, desk, symbol, h.spot_price::DOUBLE AS spot, round(qty * h.spot_price, 2) AS mtm
  FROM held JOIN price_history h USING (symbol) WHERE h.price_date = d AND qty <> 0),
scoped AS (SELECT d, desk AS scope, symbol, spot, mtm FROM valued UNION ALL SELECT d, 'Firm', symbol, spot, mtm FROM valued),
sizes AS (SELECT d, count(DISTINCT symbol) AS n FROM valued GROUP BY d),
symbols AS (SELECT DISTINCT d, symbol FROM valued),
moves AS (
  SELECT * FROM (SELECT symbol, price_date,
    spot_price::DOUBLE / lag(spot_price) OVER (PARTITION BY symbol ORDER BY price_date)::DOUBLE - 1 AS move FROM price_history)
  WHERE move IS NOT NULL),
scenarios AS (
  SELECT d, price_date FROM symbols JOIN moves USING (symbol) JOIN sizes USING (d) WHERE price_date <= d
  GROUP BY d, price_date, n HAVING count(*) = n),
losses AS (
  SELECT d, scope, price_date, -sum(mtm::DOUBLE * move) AS loss
  FROM scoped JOIN scenarios USING (d) JOIN moves USING (symbol, price_date) GROUP BY d, scope, price_date),
risk AS (
  SELECT d, scope, len(all_losses) AS n, all_losses[1 + (len(all_losses) // 100)] AS var
  FROM (SELECT d, scope, list(loss ORDER BY loss DESC) AS all_losses FROM losses GROUP BY d, scope)),
outcomes AS (
  SELECT d, min(price_date) AS o FROM (
    SELECT d, price_date FROM symbols JOIN price_history USING (symbol) JOIN sizes USING (d) WHERE price_date > d
    GROUP BY d, price_date, n HAVING count(*) = n) GROUP BY d),
actual AS (
  SELECT d, scope, o, -sum(mtm::DOUBLE * (h.spot_price::DOUBLE / spot - 1)) AS loss
  FROM scoped JOIN outcomes USING (d) JOIN price_history h ON h.symbol = scoped.symbol AND h.price_date = o GROUP BY d, scope, o)
SELECT d AS as_of_date, scope, n::BIGINT AS scenario_count, var AS value_at_risk_usd, o AS outcome_date,
  loss AS actual_loss_usd, loss > var AS exceeded
FROM risk JOIN actual USING (d, scope) WHERE n >= 250

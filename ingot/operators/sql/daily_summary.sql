WITH d AS (SELECT max(pnl_date) AS day FROM pnl),
p AS (
  SELECT sum(unrealised_pnl)::DECIMAL(28,2) AS total_pnl_usd,
    sum(CASE WHEN desk = 'Precious Metals' THEN unrealised_pnl END)::DECIMAL(28,2) AS precious_pnl_usd,
    sum(CASE WHEN desk = 'Base Metals' THEN unrealised_pnl END)::DECIMAL(28,2) AS base_pnl_usd
  FROM pnl WHERE pnl_date = (SELECT day FROM d)),
o AS (SELECT count(*)::BIGINT AS open_positions FROM positions
      WHERE as_of_date = (SELECT day FROM d) AND long_short <> 'Flat'),
r AS (SELECT symbol, price_date, spot_price,
        lag(spot_price) OVER (PARTITION BY symbol ORDER BY price_date) AS prior_spot
      FROM price_history),
m AS (SELECT symbol,
        CASE WHEN prior_spot IS NULL OR prior_spot = 0 THEN 0.0
             ELSE ((spot_price - prior_spot) * 100 / prior_spot)::DOUBLE END AS move_pct
      FROM r QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC) = 1),
t AS (SELECT symbol, move_pct FROM m ORDER BY abs(move_pct) DESC, symbol LIMIT 1)
SELECT (SELECT day FROM d) AS as_of_date, p.total_pnl_usd, p.precious_pnl_usd, p.base_pnl_usd, o.open_positions,
  t.symbol AS top_mover_symbol, t.move_pct AS top_move_pct
FROM p, o, t

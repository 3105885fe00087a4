WITH d AS (SELECT max(pnl_date) AS d1 FROM pnl),
d0 AS (SELECT max(pnl_date) AS d0 FROM pnl, d WHERE pnl_date < d1),
a AS (SELECT p.* FROM pnl p, d0 WHERE p.pnl_date = d0.d0),
b AS (SELECT p.* FROM pnl p, d WHERE p.pnl_date = d.d1),
j AS (
  SELECT a.pnl_date AS prev_date, b.pnl_date AS curr_date, a.book_id, a.symbol, a.spot_price_usd AS prev_spot,
    b.spot_price_usd AS curr_spot,
    CASE WHEN a.spot_price_usd <> 0 THEN round((b.spot_price_usd - a.spot_price_usd) * 100 / a.spot_price_usd, 4)::DOUBLE END AS spot_move_pct,
    a.net_quantity AS prev_quantity, b.net_quantity AS curr_quantity,
    round((b.spot_price_usd - a.spot_price_usd) * a.net_quantity, 2)::DECIMAL(38,2) AS price_effect_usd,
    round((b.net_quantity - a.net_quantity) * b.spot_price_usd, 2)::DECIMAL(38,2) AS position_effect_usd,
    round(b.unrealised_pnl - a.unrealised_pnl, 2)::DECIMAL(38,2) AS total_day_pnl
  FROM a JOIN b ON a.book_id = b.book_id AND a.symbol = b.symbol)
SELECT *, (total_day_pnl - price_effect_usd - position_effect_usd)::DECIMAL(38,2) AS unexplained_usd FROM j

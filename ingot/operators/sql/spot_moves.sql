WITH r AS (SELECT symbol, price_date, spot_price, lag(spot_price) OVER (PARTITION BY symbol ORDER BY price_date) AS prior_spot
           FROM price_history QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC) = 1)
SELECT symbol, price_date AS latest_date, spot_price AS latest_spot, prior_spot,
  CASE WHEN prior_spot IS NOT NULL AND prior_spot <> 0 THEN ((spot_price - prior_spot) * 100 / prior_spot)::DOUBLE ELSE 0.0 END AS spot_move_pct,
  CASE WHEN prior_spot IS NULL OR prior_spot = 0 OR spot_price >= prior_spot THEN '▲' ELSE '▼' END AS direction
FROM r

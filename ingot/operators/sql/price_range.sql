WITH l AS (SELECT symbol, max(price_date) AS last FROM price_history GROUP BY symbol),
w AS (SELECT p.* FROM price_history p JOIN l ON p.symbol = l.symbol AND p.price_date > l.last - INTERVAL 30 DAY),
a AS (SELECT symbol, arg_max(spot_price, price_date) AS latest_spot, max(spot_price) AS high_30d, min(spot_price) AS low_30d
      FROM w GROUP BY symbol)
SELECT *, CASE WHEN high_30d <> low_30d THEN ((latest_spot - low_30d) * 100 / (high_30d - low_30d))::DOUBLE ELSE 0.0 END AS range_position_pct
FROM a

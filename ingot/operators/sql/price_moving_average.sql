SELECT symbol, price_date, spot_price, ((sign((sum(spot_price) OVER w)) * ((2 * abs(((sum(spot_price) OVER w) * 1000000)::HUGEINT) + (count(spot_price) OVER w) * 100) // (2 * (count(spot_price) OVER w) * 100)))::DECIMAL(38,0) * 0.0001)::DOUBLE AS moving_average,
  (count(spot_price) OVER w)::INTEGER AS obs_count
FROM price_history WINDOW w AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)

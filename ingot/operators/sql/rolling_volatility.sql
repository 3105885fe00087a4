WITH r AS (
  SELECT symbol, price_date, spot_price, lag(spot_price) OVER (PARTITION BY symbol ORDER BY price_date) AS prev
  FROM price_history),
ret AS (SELECT symbol, price_date, spot_price, CASE WHEN prev > 0 THEN ln(spot_price::DOUBLE / prev::DOUBLE) END AS log_return
        FROM r WHERE prev IS NOT NULL),
rv AS (SELECT symbol, price_date,
  round(stddev_samp(log_return) OVER w * sqrt(252) * 100, 4) AS volatility_pct, count(log_return) OVER w AS n
  FROM ret WINDOW w AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT symbol, price_date, volatility_pct FROM rv WHERE n >= 15

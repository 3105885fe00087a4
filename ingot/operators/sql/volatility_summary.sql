WITH r AS (
  SELECT symbol, price_date, spot_price, lag(spot_price) OVER (PARTITION BY symbol ORDER BY price_date) AS prev
  FROM price_history),
ret AS (SELECT symbol, price_date, spot_price, CASE WHEN prev > 0 THEN ln(spot_price::DOUBLE / prev::DOUBLE) END AS log_return
        FROM r WHERE prev IS NOT NULL),
rv AS (SELECT symbol, price_date,
  round(stddev_samp(log_return) OVER w * sqrt(252) * 100, 4) AS volatility_pct, count(log_return) OVER w AS n
  FROM ret WINDOW w AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
cur AS (SELECT symbol, arg_max(volatility_pct, price_date) AS v FROM rv WHERE n >= 15 GROUP BY symbol),
span AS (SELECT symbol, max(spot_price) AS hi, min(spot_price) AS lo FROM price_history GROUP BY symbol)
SELECT span.symbol, coalesce(round(cur.v, 2), 0.0)::DOUBLE AS current_volatility_pct, round(hi, 4)::DOUBLE AS high_spot,
  round(lo, 4)::DOUBLE AS low_spot, CASE WHEN lo > 0 THEN round((hi - lo) * 100 / lo, 2)::DOUBLE ELSE 0.0 END AS range_pct
FROM span LEFT JOIN cur ON span.symbol = cur.symbol

WITH r AS (
  SELECT symbol, price_date, spot_price, lag(spot_price) OVER (PARTITION BY symbol ORDER BY price_date) AS prev
  FROM price_history),
ret AS (SELECT symbol, price_date, spot_price, CASE WHEN prev > 0 THEN ln(spot_price::DOUBLE / prev::DOUBLE) END AS log_return
        FROM r WHERE prev IS NOT NULL)
SELECT * FROM ret

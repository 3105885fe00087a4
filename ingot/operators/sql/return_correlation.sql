WITH r AS (
  SELECT symbol, price_date, spot_price, lag(spot_price) OVER (PARTITION BY symbol ORDER BY price_date) AS prev
  FROM price_history),
ret AS (SELECT symbol, price_date, spot_price, CASE WHEN prev > 0 THEN ln(spot_price::DOUBLE / prev::DOUBLE) END AS log_return
        FROM r WHERE prev IS NOT NULL),
d AS (SELECT price_date, symbol, avg(log_return) AS r FROM ret GROUP BY price_date, symbol),

pr AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_obs,
         covar_samp(a.r, b.r) AS cov, stddev_samp(a.r) AS sa, stddev_samp(b.r) AS sb
       FROM d a JOIN d b ON a.price_date = b.price_date
       WHERE a.r IS NOT NULL AND b.r IS NOT NULL GROUP BY 1, 2),
c AS (SELECT symbol_a, symbol_b, n_obs::BIGINT AS n_obs,
        CASE WHEN n_obs >= 2 AND sa * sb > 0 THEN least(greatest(cov / (sa * sb), -1.0), 1.0) END AS r FROM pr)
SELECT symbol_a, symbol_b, round(r, 4) AS correlation, n_obs FROM c

WITH a AS (
  SELECT metal, symbol,
  coalesce(sum(CASE WHEN buy_sell = 'Buy' THEN notional_usd END), 0)::DECIMAL(28,2) AS gross_long_usd,
  coalesce(sum(CASE WHEN buy_sell = 'Sell' THEN notional_usd END), 0)::DECIMAL(28,2) AS gross_short_usd
  FROM trades WHERE status <> 'Cancelled' GROUP BY metal, symbol),
s AS (SELECT *, sum(gross_long_usd + gross_short_usd) OVER () AS total FROM a),
c AS (SELECT metal, symbol,
  CASE WHEN total <> 0 THEN round((gross_long_usd + gross_short_usd) / total, 4)::DOUBLE ELSE 0.0 END AS concentration FROM s)
SELECT metal, symbol, concentration,
  CASE WHEN concentration > 0 AND concentration <= 0.10 THEN 'Normal'
       WHEN concentration > 0.10 AND concentration <= 0.25 THEN 'Elevated'
       WHEN concentration > 0.25 AND concentration <= 0.40 THEN 'Medium'
       WHEN concentration > 0.40 AND concentration <= 1 THEN 'HIGH' END AS tier,
  concentration > 0.40 AS breach
FROM c

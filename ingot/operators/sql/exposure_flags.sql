WITH a AS (
  SELECT metal,
  coalesce(sum(CASE WHEN buy_sell = 'Buy' THEN notional_usd END), 0)::DECIMAL(28,2) AS gross_long_usd,
  coalesce(sum(CASE WHEN buy_sell <> 'Buy' THEN notional_usd END), 0)::DECIMAL(28,2) AS gross_short_usd
  FROM trades WHERE status <> 'Cancelled' GROUP BY metal),
s AS (SELECT *, sum(gross_long_usd + gross_short_usd) OVER () AS total FROM a),
f AS (SELECT metal, gross_long_usd, gross_short_usd, (gross_long_usd - gross_short_usd)::DECIMAL(28,2) AS net_exposure_usd,
  CASE WHEN total <> 0 THEN ((gross_long_usd + gross_short_usd) / total)::DOUBLE ELSE 0.0 END AS share FROM s)
SELECT *, CASE WHEN share > 0.40 THEN '⚠ HIGH' WHEN share > 0.25 THEN '~ MED' ELSE '✓ OK' END AS flag,
  CASE WHEN share > 0.40 THEN 'BREACH' END AS alert
FROM f

WITH a AS (
  SELECT metal, symbol,
  coalesce(sum(CASE WHEN buy_sell = 'Buy' THEN notional_usd END), 0)::DECIMAL(28,2) AS gross_long_usd,
  coalesce(sum(CASE WHEN buy_sell = 'Sell' THEN notional_usd END), 0)::DECIMAL(28,2) AS gross_short_usd,
    count(*)::BIGINT AS trade_count
  FROM trades WHERE status <> 'Cancelled' GROUP BY metal, symbol),
s AS (SELECT *, sum(gross_long_usd + gross_short_usd) OVER () AS total FROM a)
SELECT metal, symbol, gross_long_usd, gross_short_usd, (gross_long_usd - gross_short_usd)::DECIMAL(28,2) AS net_exposure_usd,
  trade_count, CASE WHEN total <> 0 THEN round((gross_long_usd + gross_short_usd) / total, 4)::DOUBLE ELSE 0.0 END AS concentration
FROM s

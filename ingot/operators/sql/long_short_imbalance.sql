WITH a AS (
  SELECT t.symbol, m.metal_name,
    coalesce(sum(CASE WHEN buy_sell = 'Buy' THEN quantity END), 0)::DECIMAL(28,4) AS long_qty,
    coalesce(sum(CASE WHEN buy_sell = 'Sell' THEN quantity END), 0)::DECIMAL(28,4) AS short_qty
  FROM trades t JOIN metals m ON t.symbol = m.symbol
  WHERE status IN ('Confirmed', 'Pending', 'Settled') GROUP BY t.symbol, m.metal_name)
SELECT symbol, metal_name, long_qty, short_qty, (long_qty - short_qty)::DECIMAL(28,4) AS net_qty,
  CASE WHEN long_qty + short_qty <> 0 THEN round(abs(long_qty - short_qty) * 100 / (long_qty + short_qty), 2)::DOUBLE END AS imbalance_pct,
  CASE WHEN long_qty + short_qty <> 0 AND abs(long_qty - short_qty) * 100 / (long_qty + short_qty) > 50
       THEN '⚠ IMBALANCED' ELSE '✓ BALANCED' END AS balance_flag
FROM a

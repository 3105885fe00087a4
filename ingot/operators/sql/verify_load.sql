WITH tr AS (
  SELECT count(*) FILTER (WHERE len(_reasons) > 0)::DOUBLE / nullif(count(*), 0) AS rate FROM trades_checked),
v AS (
  SELECT 'active_trades' AS check_name, (SELECT count(*) FROM trades WHERE status <> 'Cancelled')::DOUBLE AS value,
    'pos' AS rule
  UNION ALL SELECT 'prices', (SELECT count(*) FROM price_history)::DOUBLE, 'pos'
  UNION ALL SELECT 'positions', (SELECT count(*) FROM positions)::DOUBLE, 'pos'
  UNION ALL SELECT 'pnl_rows', (SELECT count(*) FROM pnl)::DOUBLE, 'pos'
  UNION ALL SELECT 'blank_symbol_trades',
    (SELECT count(*) FROM trades WHERE symbol IS NULL OR trim(symbol) = '')::DOUBLE, 'zero'
  UNION ALL SELECT 'bad_prices',
    (SELECT count(*) FROM price_history WHERE spot_price IS NULL OR spot_price <= 0)::DOUBLE, 'zero'
  UNION ALL SELECT 'pnl_mismatches',
    (SELECT count(*) FROM pnl WHERE abs(unrealised_pnl - (mtm_value_usd - cost_basis_usd)) > 1.00)::DOUBLE, 'zero'
  UNION ALL SELECT 'unknown_symbol_trades',
    (SELECT count(*) FROM trades t WHERE NOT EXISTS (SELECT 1 FROM metals m WHERE m.symbol = t.symbol))::DOUBLE,
    'zero'
  UNION ALL SELECT 'trade_rejection_rate', (SELECT rate FROM tr), 'rate')
SELECT check_name, coalesce(value, 0.0) AS value,
  CASE WHEN (rule = 'pos' AND coalesce(value, 0) > 0) OR (rule = 'zero' AND coalesce(value, 0) = 0)
            OR (rule = 'rate' AND coalesce(value, 0) < 0.10) THEN 'PASS' ELSE 'FAIL' END AS result
FROM v

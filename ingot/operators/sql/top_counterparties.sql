WITH a AS (
  SELECT counterparty, sum(notional_usd)::DECIMAL(28,2) AS gross_notional_usd, count(*)::BIGINT AS trade_count,
    ((sign(sum(notional_usd)) * ((2 * abs((sum(notional_usd) * 100)::HUGEINT) + count(notional_usd) * 1) // (2 * count(notional_usd) * 1)))::DECIMAL(38,0) * 0.01::DECIMAL(28,2)) AS avg_trade_usd
  FROM trades WHERE status <> 'Cancelled' AND counterparty IS NOT NULL GROUP BY counterparty)
SELECT (row_number() OVER (ORDER BY gross_notional_usd DESC, counterparty ASC))::INTEGER AS rank, * FROM a
ORDER BY rank LIMIT 5

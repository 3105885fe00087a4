WITH bk AS (
  SELECT t.book_id, sum(notional_usd)::DECIMAL(28,2) AS book_notional_usd
  FROM trades t JOIN books k ON t.book_id = k.book_id
  WHERE status IN ('Confirmed', 'Pending') GROUP BY t.book_id),
bks AS (SELECT book_id, book_notional_usd / sum(book_notional_usd) OVER () AS share FROM bk),
ma AS (
  SELECT symbol,
    coalesce(sum(CASE WHEN buy_sell = 'Buy' THEN notional_usd END), 0)::DECIMAL(28,2)
      + coalesce(sum(CASE WHEN buy_sell = 'Sell' THEN notional_usd END), 0)::DECIMAL(28,2) AS gross
  FROM trades WHERE status <> 'Cancelled' GROUP BY metal, symbol),
mc AS (SELECT symbol, CASE WHEN sum(gross) OVER () <> 0 THEN round(gross / sum(gross) OVER (), 4)::DOUBLE ELSE 0.0 END AS c
       FROM ma),
pb AS (SELECT book_id, symbol, unrealised_pnl, cost_basis_usd
       FROM pnl WHERE pnl_date = (SELECT max(pnl_date) FROM pnl)
         AND abs(unrealised_pnl) * 100 > 10 * abs(cost_basis_usd)),
g AS (SELECT counterparty, sum(notional_usd)::DECIMAL(28,2) AS gross FROM trades
      WHERE status IN ('Confirmed', 'Pending') AND counterparty IS NOT NULL GROUP BY counterparty),
l AS (SELECT counterparty, arg_max(limit_usd, effective_from) AS limit_usd FROM credit_limits
      WHERE effective_from <= DATE '2024-12-31' GROUP BY counterparty),
cb AS (SELECT g.counterparty, g.gross, coalesce(l.limit_usd, 25000000)::DECIMAL(18,2) AS lim
       FROM g LEFT JOIN l ON g.counterparty = l.counterparty)
SELECT DATE '2024-12-31' AS breach_date, 'BOOK_CONCENTRATION' AS breach_type, book_id, NULL::VARCHAR AS metal,
  NULL::VARCHAR AS counterparty, share::DOUBLE AS value, 0.40::DOUBLE AS limit_value, 'Open' AS status
FROM bks WHERE share > 0.40
UNION ALL
SELECT DATE '2024-12-31', 'METAL_CONCENTRATION', NULL, symbol, NULL, c, 0.40, 'Open' FROM mc WHERE c > 0.40
UNION ALL
SELECT DATE '2024-12-31', 'PNL_VS_COST', book_id, symbol, NULL,
  CASE WHEN cost_basis_usd <> 0 THEN (unrealised_pnl * 100 / abs(cost_basis_usd))::DOUBLE END, 10.0, 'Open' FROM pb
UNION ALL
SELECT DATE '2024-12-31', 'COUNTERPARTY_LIMIT', NULL, NULL, counterparty, gross::DOUBLE, lim::DOUBLE, 'Open'
FROM cb WHERE gross > lim

WITH facts AS (
  SELECT trade_date AS report_date, book_id, desk, symbol, 1 AS n, notional_usd AS notional,
    CASE WHEN status IN ('Confirmed', 'Pending') THEN buy_sell END AS open_side, NULL AS pnl, NULL AS mtm, NULL AS cost
  FROM trades WHERE status <> 'Cancelled'
  UNION ALL
  SELECT pnl_date, book_id, desk, symbol, 0, NULL, NULL, unrealised_pnl, mtm_value_usd, cost_basis_usd FROM pnl),
classed AS (SELECT f.*, m.asset_class FROM facts f LEFT JOIN metals m ON m.symbol = f.symbol)
SELECT report_date,
  concat_ws(',', CASE WHEN grouping(asset_class) = 0 THEN 'asset_class' END, CASE WHEN grouping(book_id) = 0 THEN 'book_id' END,
    CASE WHEN grouping(desk) = 0 THEN 'desk' END, CASE WHEN grouping(symbol) = 0 THEN 'symbol' END) AS sliced_by,
  asset_class, book_id, desk, symbol, sum(n)::BIGINT AS active_trade_count,
  coalesce(sum(notional), 0)::DECIMAL(28,2) AS total_notional_usd, max(notional)::DECIMAL(18,2) AS largest_trade_usd,
  coalesce(sum(notional) FILTER (open_side = 'Buy'), 0)::DECIMAL(28,2) AS gross_long_usd,
  coalesce(sum(notional) FILTER (open_side = 'Sell'), 0)::DECIMAL(28,2) AS gross_short_usd,
  coalesce(sum(pnl), 0)::DECIMAL(28,2) AS total_pnl_usd, coalesce(sum(mtm), 0)::DECIMAL(28,2) AS total_mtm_usd,
  coalesce(sum(cost), 0)::DECIMAL(28,2) AS total_cost_usd,
  count(*) FILTER (pnl > 0) AS winning_positions, count(*) FILTER (pnl < 0) AS losing_positions
FROM classed GROUP BY report_date, CUBE (asset_class, book_id, desk, symbol)

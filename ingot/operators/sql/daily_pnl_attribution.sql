WITH days AS (
  SELECT d::DATE AS d FROM range(DATE '2022-12-30', DATE '2025-01-01', INTERVAL 1 DAY) r(d) WHERE isodow(d) < 6),
pairs AS (SELECT DISTINCT book_id, symbol FROM trades WHERE status <> 'Cancelled'),
valued AS (
  SELECT d, p.book_id, p.symbol,
    (SELECT sum(CASE WHEN buy_sell = 'Buy' THEN quantity ELSE -quantity END) FROM trades t
     WHERE t.book_id = p.book_id AND t.symbol = p.symbol AND status <> 'Cancelled' AND trade_date <= d)::DECIMAL(28,4) AS qty,
    (SELECT sum(CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END) FROM trades t
     WHERE t.book_id = p.book_id AND t.symbol = p.symbol AND status <> 'Cancelled' AND trade_date <= d)::DECIMAL(38,2) AS cost,
    (SELECT max(price_date) FROM price_history h WHERE h.symbol = p.symbol AND price_date <= d) AS priced
  FROM days CROSS JOIN pairs p),
profit AS (
  SELECT v.*, h.spot_price AS spot, (round(qty::DECIMAL(19,4) * h.spot_price, 2) - cost)::DECIMAL(38,2) AS pnl
  FROM valued v JOIN price_history h ON h.symbol = v.symbol AND h.price_date = v.priced WHERE qty IS NOT NULL),
steps AS (
  SELECT a.*, a.pnl - coalesce(b.pnl, 0) AS change,
    coalesce(round(b.qty::DECIMAL(19,4) * (a.spot - b.spot)::DECIMAL(18,6), 2), 0) AS by_price
  FROM profit a LEFT JOIN profit b ON a.book_id = b.book_id AND a.symbol = b.symbol
    AND b.d = a.d - CASE isodow(a.d) WHEN 1 THEN 3 ELSE 1 END)
SELECT d AS pnl_date, book_id, symbol, qty AS net_quantity, spot AS spot_price_usd, (d - priced)::INT AS price_age_days,
  pnl AS pnl_usd, change::DECIMAL(38,2) AS pnl_change_usd, by_price::DECIMAL(38,2) AS price_effect_usd,
  (change - by_price)::DECIMAL(38,2) AS trading_effect_usd
FROM steps WHERE d >= DATE '2023-01-02'

WITH lots AS (
  SELECT book_id, symbol, buy_sell = 'Buy' AS bought, trade_date, trade_price,
    sum(quantity) OVER queue AS until, until - quantity AS since
  FROM trades WHERE status <> 'Cancelled' AND trade_date <= DATE '2024-12-31'
  WINDOW queue AS (PARTITION BY book_id, symbol, buy_sell = 'Buy' ORDER BY trade_date, trade_id ROWS UNBOUNDED PRECEDING)),
matches AS (
  SELECT b.book_id, b.symbol, greatest(b.trade_date, s.trade_date) AS realised_date,
    least(b.until, s.until) - greatest(b.since, s.since) AS quantity, b.trade_price AS paid, s.trade_price AS got
  FROM lots b JOIN lots s ON b.book_id = s.book_id AND b.symbol = s.symbol AND b.since < s.until AND s.since < b.until
  WHERE b.bought AND NOT s.bought)
SELECT realised_date, book_id, symbol, sum(quantity)::DECIMAL(28,4) AS matched_quantity,
  round(sum(quantity::DECIMAL(18,4) * got), 2)::DECIMAL(38,2) AS proceeds_usd,
  round(sum(quantity::DECIMAL(18,4) * paid), 2)::DECIMAL(38,2) AS cost_usd, proceeds_usd - cost_usd AS realised_pnl_usd
FROM matches GROUP BY realised_date, book_id, symbol

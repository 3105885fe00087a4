WITH lines AS (
  SELECT * REPLACE (coalesce(notional_usd, round(quantity * trade_price, 2)::DECIMAL(18,2)) AS notional_usd),
    landed_at::DATE AS landed,
    lead(landed_at::DATE) OVER (PARTITION BY trade_id ORDER BY landed_at, source_file, line_no) AS replaced
  FROM trades_valid),
days AS (
  SELECT range::DATE AS day FROM range(DATE '2023-01-02', DATE '2025-01-01', INTERVAL 1 DAY) WHERE isodow(range) < 6),
held AS (
  SELECT day, book_id, symbol, CASE WHEN buy_sell = 'Buy' THEN 1 ELSE -1 END AS side, quantity, notional_usd,
    (landed <= day AND (replaced IS NULL OR replaced > day))::INT AS known, (replaced IS NULL)::INT AS current
  FROM days JOIN lines ON trade_date <= day WHERE status <> 'Cancelled')
SELECT day AS as_of_date, book_id, symbol,
  sum(side * known * quantity) AS quantity_then, sum(side * current * quantity) AS quantity_now,
  quantity_now - quantity_then AS quantity_change,
  sum(side * known * notional_usd) AS cost_then_usd, sum(side * current * notional_usd) AS cost_now_usd,
  cost_now_usd - cost_then_usd AS cost_change_usd
FROM held GROUP BY day, book_id, symbol HAVING quantity_then <> quantity_now OR cost_then_usd <> cost_now_usd

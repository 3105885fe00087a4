WITH approved AS (
  SELECT * FROM price_overrides
  WHERE approval_status = 'Approved' AND trim(reason) <> '' AND trim(approved_by) <> ''
  QUALIFY row_number() OVER (PARTITION BY price_date, symbol ORDER BY approved_at DESC, override_id DESC) = 1),
held AS (
  SELECT o.price_date AS pnl_date, t.book_id, t.desk, t.metal, t.symbol, t.unit, o.override_id,
    sum(CASE WHEN buy_sell = 'Buy' THEN quantity ELSE -quantity END)::DECIMAL(28,4) AS net_quantity,
    sum(CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END) AS cost,
    p.spot_price AS vendor_price, o.override_price
  FROM approved o JOIN price_history p ON p.price_date = o.price_date AND p.symbol = o.symbol
  JOIN trades t ON t.symbol = o.symbol AND t.trade_date <= o.price_date AND t.status <> 'Cancelled'
  GROUP BY ALL HAVING net_quantity <> 0)
SELECT pnl_date, book_id, desk, metal, symbol, unit, override_id, net_quantity, vendor_price, override_price,
  round(net_quantity::DECIMAL(19,4) * vendor_price, 2) - cost AS vendor_pnl_usd,
  round(net_quantity::DECIMAL(19,4) * override_price, 2) - cost AS restated_pnl_usd,
  restated_pnl_usd - vendor_pnl_usd AS pnl_change_usd
FROM held

SELECT trade_id, trade_date, settlement_date, symbol, buy_sell, notional_usd,
  (settlement_date - trade_date)::INTEGER AS days_to_settle,
  CASE WHEN spot_at_trade IS NULL THEN 'N/A' WHEN trade_price > spot_at_trade THEN 'Above' ELSE 'At/Below' END AS price_vs_spot,
  notional_usd > 5000000 AS large_trade
FROM trades

SELECT book_id,
  sum(CASE WHEN symbol = 'XAU' THEN CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END END)::DECIMAL(28,2) AS "XAU",
  sum(CASE WHEN symbol = 'XAG' THEN CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END END)::DECIMAL(28,2) AS "XAG",
  sum(CASE WHEN symbol = 'XPT' THEN CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END END)::DECIMAL(28,2) AS "XPT",
  sum(CASE WHEN symbol = 'XPD' THEN CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END END)::DECIMAL(28,2) AS "XPD",
  sum(CASE WHEN symbol = 'HG' THEN CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END END)::DECIMAL(28,2) AS "HG",
  sum(CASE WHEN symbol = 'AL' THEN CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END END)::DECIMAL(28,2) AS "AL",
  sum(CASE WHEN symbol = 'ZN' THEN CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END END)::DECIMAL(28,2) AS "ZN",
  sum(CASE WHEN symbol = 'NI' THEN CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END END)::DECIMAL(28,2) AS "NI",
  sum(CASE WHEN buy_sell = 'Buy' THEN notional_usd ELSE -notional_usd END)::DECIMAL(28,2) AS total_usd
FROM trades WHERE status IN ('Confirmed', 'Pending') GROUP BY book_id

WITH v AS (
  -- dimension references
  SELECT 'trades' AS table_name, 'unknown_symbol' AS violation, symbol AS key_value FROM trades t
    WHERE NOT EXISTS (SELECT 1 FROM metals m WHERE m.symbol = t.symbol)
  UNION ALL SELECT 'price_history', 'unknown_symbol', symbol FROM price_history t
    WHERE NOT EXISTS (SELECT 1 FROM metals m WHERE m.symbol = t.symbol)
  UNION ALL SELECT 'positions', 'unknown_symbol', symbol FROM positions t
    WHERE NOT EXISTS (SELECT 1 FROM metals m WHERE m.symbol = t.symbol)
  UNION ALL SELECT 'pnl_daily', 'unknown_symbol', symbol FROM pnl t
    WHERE NOT EXISTS (SELECT 1 FROM metals m WHERE m.symbol = t.symbol)
  UNION ALL SELECT 'trades', 'unknown_book', book_id FROM trades t
    WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = t.book_id)
  UNION ALL SELECT 'positions', 'unknown_book', book_id FROM positions t
    WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = t.book_id)
  UNION ALL SELECT 'pnl_daily', 'unknown_book', book_id FROM pnl t
    WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = t.book_id)
  -- required columns
  UNION ALL SELECT 'trades', 'null_required', coalesce(trade_id, '') FROM trades
    WHERE trade_id IS NULL OR trade_date IS NULL OR settlement_date IS NULL OR metal IS NULL OR symbol IS NULL
       OR desk IS NULL OR book_id IS NULL OR buy_sell IS NULL OR quantity IS NULL OR trade_price IS NULL
       OR status IS NULL
  UNION ALL SELECT 'price_history', 'null_required',
      coalesce(price_date::VARCHAR, '') || '|' || coalesce(symbol, '') FROM price_history
    WHERE price_date IS NULL OR metal IS NULL OR symbol IS NULL OR spot_price IS NULL
  UNION ALL SELECT 'positions', 'null_required',
      coalesce(as_of_date::VARCHAR, '') || '|' || coalesce(book_id, '') || '|' || coalesce(symbol, '') FROM positions
    WHERE as_of_date IS NULL OR book_id IS NULL OR desk IS NULL OR metal IS NULL OR symbol IS NULL
       OR net_quantity IS NULL OR long_short IS NULL
  UNION ALL SELECT 'pnl_daily', 'null_required',
      coalesce(pnl_date::VARCHAR, '') || '|' || coalesce(book_id, '') || '|' || coalesce(symbol, '') FROM pnl
    WHERE pnl_date IS NULL OR book_id IS NULL OR metal IS NULL OR symbol IS NULL
  -- allowed values and positive amounts
  UNION ALL SELECT 'trades', 'bad_value', desk FROM trades WHERE desk NOT IN ('Precious Metals', 'Base Metals')
  UNION ALL SELECT 'trades', 'bad_value', buy_sell FROM trades WHERE buy_sell NOT IN ('Buy', 'Sell')
  UNION ALL SELECT 'trades', 'bad_value', status FROM trades
    WHERE status NOT IN ('Confirmed', 'Pending', 'Settled', 'Cancelled')
  UNION ALL SELECT 'trades', 'bad_value', trade_type FROM trades
    WHERE trade_type NOT IN ('Spot', 'Forward', 'Option', 'Swap')
  UNION ALL SELECT 'trades', 'bad_value', quantity::VARCHAR FROM trades WHERE quantity <= 0
  UNION ALL SELECT 'trades', 'bad_value', trade_price::VARCHAR FROM trades WHERE trade_price <= 0
  UNION ALL SELECT 'price_history', 'bad_value', spot_price::VARCHAR FROM price_history WHERE spot_price <= 0
  UNION ALL SELECT 'positions', 'bad_value', desk FROM positions WHERE desk NOT IN ('Precious Metals', 'Base Metals')
  UNION ALL SELECT 'positions', 'bad_value', long_short FROM positions WHERE long_short NOT IN ('Long', 'Short', 'Flat')
  UNION ALL SELECT 'pnl_daily', 'bad_value', desk FROM pnl WHERE desk NOT IN ('Precious Metals', 'Base Metals')
  UNION ALL SELECT 'pnl_daily', 'bad_value', long_short FROM pnl WHERE long_short NOT IN ('Long', 'Short', 'Flat')),
dups AS (
  SELECT 'trades' AS table_name, coalesce(trade_id, '') AS key_value, count(*) AS n FROM trades GROUP BY trade_id
  UNION ALL SELECT 'price_history', coalesce(price_date::VARCHAR, '') || '|' || coalesce(symbol, ''), count(*)
    FROM price_history GROUP BY price_date, symbol
  UNION ALL SELECT 'positions',
      coalesce(as_of_date::VARCHAR, '') || '|' || coalesce(book_id, '') || '|' || coalesce(symbol, ''), count(*)
    FROM positions GROUP BY as_of_date, book_id, symbol
  UNION ALL SELECT 'pnl_daily',
      coalesce(pnl_date::VARCHAR, '') || '|' || coalesce(book_id, '') || '|' || coalesce(symbol, ''), count(*)
    FROM pnl GROUP BY pnl_date, book_id, symbol)
SELECT table_name, violation, key_value, count(*)::BIGINT AS row_count FROM v GROUP BY table_name, violation, key_value
UNION ALL
SELECT table_name, 'duplicate_key', key_value, n::BIGINT FROM dups WHERE n > 1

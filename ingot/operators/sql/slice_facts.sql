SELECT trade_id, trade_date, desk, book_id, symbol, status, notional_usd FROM trades

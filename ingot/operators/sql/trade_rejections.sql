SELECT * FROM trades_rejected

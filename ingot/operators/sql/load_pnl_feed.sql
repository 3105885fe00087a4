SELECT * FROM pnl

SELECT pnl_date, NULL::VARCHAR AS symbol, sum(unrealised_pnl)::DECIMAL(28,2) AS total_pnl_usd FROM pnl
WHERE pnl_date > (SELECT max(pnl_date) FROM pnl) - INTERVAL 30 DAY GROUP BY pnl_date

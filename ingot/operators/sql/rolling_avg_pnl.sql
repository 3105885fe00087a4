WITH d AS (SELECT pnl_date, sum(unrealised_pnl)::DECIMAL(28,2) AS daily_pnl_usd FROM pnl GROUP BY pnl_date)
SELECT pnl_date, daily_pnl_usd,
  (avg(daily_pnl_usd) OVER (ORDER BY pnl_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW))::DOUBLE AS rolling_avg_pnl_usd
FROM d

WITH d AS (SELECT pnl_date, sum(unrealised_pnl)::DECIMAL(28,2) AS daily_pnl_usd FROM pnl GROUP BY pnl_date)
SELECT pnl_date, daily_pnl_usd,
  (sum(daily_pnl_usd) OVER (PARTITION BY year(pnl_date) ORDER BY pnl_date))::DECIMAL(38,2) AS pnl_ytd,
  (sum(daily_pnl_usd) OVER (PARTITION BY year(pnl_date), quarter(pnl_date) ORDER BY pnl_date))::DECIMAL(38,2) AS pnl_qtd,
  (sum(daily_pnl_usd) OVER (PARTITION BY year(pnl_date), month(pnl_date) ORDER BY pnl_date))::DECIMAL(38,2) AS pnl_mtd
FROM d

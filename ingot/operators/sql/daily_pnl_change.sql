WITH d AS (SELECT pnl_date, sum(unrealised_pnl)::DECIMAL(28,2) AS t FROM pnl GROUP BY pnl_date),
l AS (SELECT pnl_date, t, lag(t) OVER (ORDER BY pnl_date) AS y FROM d QUALIFY row_number() OVER (ORDER BY pnl_date DESC) = 1)
SELECT pnl_date AS last_date, t AS pnl_today, y AS pnl_yesterday, (t - y)::DECIMAL(28,2) AS daily_change,
  CASE WHEN y IS NOT NULL AND y <> 0 THEN ((t - y) * 100 / abs(y))::DOUBLE ELSE 0.0 END AS daily_change_pct,
  CASE WHEN t - y >= 0 THEN '▲ ' ELSE '▼ ' END || '$' || format('{:,.2f}', abs(t - y)::DOUBLE) AS change_label
FROM l

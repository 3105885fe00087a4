WITH counts AS (
  SELECT 'trades' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE len(_reasons) = 0) AS rows_valid,
    (SELECT count(*) FROM trades) AS rows_inserted FROM trades_checked
  UNION ALL
  SELECT 'price_history', count(*), count(*) FILTER (WHERE len(_reasons) = 0), (SELECT count(*) FROM price_history)
  FROM price_history_checked
  UNION ALL
  SELECT 'positions', count(*), count(*) FILTER (WHERE len(_reasons) = 0), (SELECT count(*) FROM positions)
  FROM positions_checked
  UNION ALL
  SELECT 'pnl_daily', count(*), count(*) FILTER (WHERE len(_reasons) = 0), (SELECT count(*) FROM pnl)
  FROM pnl_checked),
rated AS (
  SELECT *, rows_read - rows_valid AS rows_rejected,
    CASE WHEN rows_read > 0 THEN (rows_read - rows_valid) / rows_read ELSE 0.0 END::DOUBLE AS rejection_rate
  FROM counts)
SELECT table_name, rows_read::BIGINT AS rows_read, rows_valid::BIGINT AS rows_valid,
  rows_rejected::BIGINT AS rows_rejected, rows_inserted::BIGINT AS rows_inserted, 0::BIGINT AS rows_updated,
  rejection_rate,
  CASE WHEN rejection_rate > 0.10 THEN 'COMPLETE_WITH_WARNINGS' ELSE 'COMPLETE' END AS status,
  bool_or(rejection_rate > 0.10) OVER () AS run_failed
FROM rated

SELECT count_if(unrealised_pnl > 0)::BIGINT AS winners, count_if(unrealised_pnl < 0)::BIGINT AS losers,
  count(*)::BIGINT AS total_rows,
  CASE WHEN count(*) > 0 THEN round(count_if(unrealised_pnl > 0) * 100.0 / count(*), 2) ELSE 0.0 END::DOUBLE AS win_rate,
  round(avg(CASE WHEN unrealised_pnl > 0 THEN unrealised_pnl END), 2)::DOUBLE AS avg_win,
  round(avg(CASE WHEN unrealised_pnl < 0 THEN unrealised_pnl END), 2)::DOUBLE AS avg_loss
FROM pnl

SELECT count_if(trade_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31')::BIGINT AS trades_this_month,
  count_if(trade_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30')::BIGINT AS trades_prior_period,
  trades_this_month - trades_prior_period AS mom_change
FROM trades WHERE status <> 'Cancelled'

SELECT count_if(long_short <> 'Flat')::BIGINT AS open_positions, sum(net_quantity)::DECIMAL(28,4) AS net_quantity,
  count_if(long_short = 'Long')::BIGINT AS long_positions, count_if(long_short = 'Short')::BIGINT AS short_positions
FROM positions

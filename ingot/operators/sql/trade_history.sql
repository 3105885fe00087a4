WITH filled AS (
  SELECT * REPLACE (coalesce(notional_usd, round(quantity * trade_price, 2)::DECIMAL(18,2)) AS notional_usd) FROM trades_valid),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY landed_at, source_file, line_no) AS n FROM filled),
shown AS (
  SELECT a.*, CASE WHEN b.n IS NOT NULL THEN array_to_string(list_filter([
      CASE WHEN a.book_id IS DISTINCT FROM b.book_id THEN 'book_id' END,
      CASE WHEN a.buy_sell IS DISTINCT FROM b.buy_sell THEN 'buy_sell' END,
      CASE WHEN a.counterparty IS DISTINCT FROM b.counterparty THEN 'counterparty' END,
      CASE WHEN a.currency IS DISTINCT FROM b.currency THEN 'currency' END,
      CASE WHEN a.desk IS DISTINCT FROM b.desk THEN 'desk' END,
      CASE WHEN a.metal IS DISTINCT FROM b.metal THEN 'metal' END,
      CASE WHEN a.notional_usd IS DISTINCT FROM b.notional_usd THEN 'notional_usd' END,
      CASE WHEN a.quantity IS DISTINCT FROM b.quantity THEN 'quantity' END,
      CASE WHEN a.settlement_date IS DISTINCT FROM b.settlement_date THEN 'settlement_date' END,
      CASE WHEN a.spot_at_trade IS DISTINCT FROM b.spot_at_trade THEN 'spot_at_trade' END,
      CASE WHEN a.status IS DISTINCT FROM b.status THEN 'status' END,
      CASE WHEN a.symbol IS DISTINCT FROM b.symbol THEN 'symbol' END,
      CASE WHEN a.trade_date IS DISTINCT FROM b.trade_date THEN 'trade_date' END,
      CASE WHEN a.trade_price IS DISTINCT FROM b.trade_price THEN 'trade_price' END,
      CASE WHEN a.trade_type IS DISTINCT FROM b.trade_type THEN 'trade_type' END,
      CASE WHEN a.trader IS DISTINCT FROM b.trader THEN 'trader' END,
      CASE WHEN a.unit IS DISTINCT FROM b.unit THEN 'unit' END], lambda x: x IS NOT NULL), ',') END AS changed_columns
  FROM numbered a LEFT JOIN numbered b ON a.trade_id = b.trade_id AND a.n = b.n + 1),
kept AS (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY n) AS version
         FROM shown WHERE changed_columns IS NULL OR changed_columns <> '')
SELECT a.trade_id, a.version::INTEGER AS version, a.landed_at AS valid_from, b.landed_at AS valid_to,
  b.trade_id IS NULL AS is_current, a.changed_columns, a.trade_date, a.settlement_date, a.metal, a.symbol, a.desk,
  a.book_id, a.trader, a.counterparty, a.buy_sell, a.trade_type, a.quantity, a.unit, a.trade_price, a.spot_at_trade,
  a.currency, a.notional_usd, a.status, a.source_file, a.line_no
FROM kept a LEFT JOIN kept b ON a.trade_id = b.trade_id AND b.version = a.version + 1

WITH o AS (
  SELECT * FROM price_overrides
  WHERE approval_status = 'Approved' AND nullif(trim(reason), '') IS NOT NULL AND nullif(trim(approved_by), '') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY price_date, symbol ORDER BY approved_at DESC NULLS LAST, override_id DESC) = 1)
SELECT p.price_date, p.symbol, o.override_id, p.spot_price AS old_price, o.override_price AS new_price,
  o.reason, o.approved_by, o.approved_at
FROM price_history p JOIN o ON p.price_date = o.price_date AND p.symbol = o.symbol

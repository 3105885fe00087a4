WITH o AS (
  SELECT * FROM price_overrides
  WHERE approval_status = 'Approved' AND nullif(trim(reason), '') IS NOT NULL AND nullif(trim(approved_by), '') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY price_date, symbol ORDER BY approved_at DESC NULLS LAST, override_id DESC) = 1)
SELECT p.price_date, p.symbol, p.spot_price AS vendor_price, coalesce(o.override_price, p.spot_price)::DECIMAL(18,6) AS spot_price,
  o.override_id IS NOT NULL AS overridden, o.override_id
FROM price_history p LEFT JOIN o ON p.price_date = o.price_date AND p.symbol = o.symbol

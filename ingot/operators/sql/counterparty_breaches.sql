WITH g AS (SELECT counterparty, sum(notional_usd)::DECIMAL(28,2) AS gross_exposure_usd FROM trades
           WHERE status IN ('Confirmed', 'Pending') AND counterparty IS NOT NULL GROUP BY counterparty),
l AS (SELECT counterparty, arg_max(limit_usd, effective_from) AS limit_usd FROM credit_limits
      WHERE effective_from <= DATE '2024-12-31' GROUP BY counterparty),
j AS (SELECT g.counterparty, gross_exposure_usd, coalesce(l.limit_usd, 25000000)::DECIMAL(18,2) AS limit_usd,
        l.limit_usd IS NULL AS limit_is_default FROM g LEFT JOIN l ON g.counterparty = l.counterparty)
SELECT counterparty, gross_exposure_usd, limit_usd, limit_is_default,
  (gross_exposure_usd - limit_usd)::DECIMAL(28,2) AS excess_usd,
  round(gross_exposure_usd * 100 / limit_usd, 2)::DOUBLE AS utilisation_pct
FROM j WHERE gross_exposure_usd > limit_usd

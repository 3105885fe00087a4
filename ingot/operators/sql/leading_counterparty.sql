WITH a AS (SELECT counterparty, sum(notional_usd)::DECIMAL(28,2) AS gross_exposure_usd FROM trades
           WHERE status IN ('Confirmed', 'Pending') AND counterparty IS NOT NULL GROUP BY counterparty)
SELECT * FROM a WHERE gross_exposure_usd = (SELECT max(gross_exposure_usd) FROM a)

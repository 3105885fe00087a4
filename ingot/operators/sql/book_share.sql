WITH a AS (SELECT book_id, sum(notional_usd)::DECIMAL(28,2) AS book_notional_usd FROM trades WHERE status IN ('Confirmed', 'Pending') GROUP BY book_id),
s AS (SELECT *, CASE WHEN sum(book_notional_usd) OVER () <> 0
                THEN (book_notional_usd * 100 / sum(book_notional_usd) OVER ())::DOUBLE ELSE 0.0 END AS book_concentration_pct FROM a)
SELECT *, CASE WHEN book_concentration_pct > 40 THEN 'HIGH' WHEN book_concentration_pct > 25 THEN 'MEDIUM' ELSE 'NORMAL' END AS concentration_flag
FROM s

WITH b AS (
  SELECT t.book_id, k.desk, sum(notional_usd)::DECIMAL(28,2) AS book_notional_usd
  FROM trades t JOIN books k ON t.book_id = k.book_id WHERE status IN ('Confirmed', 'Pending') GROUP BY t.book_id, k.desk),
s AS (SELECT *, (sum(book_notional_usd) OVER ())::DECIMAL(28,2) AS portfolio_total_usd FROM b)
SELECT book_id, desk, book_notional_usd, portfolio_total_usd,
  CASE WHEN portfolio_total_usd <> 0 THEN round(book_notional_usd * 100 / portfolio_total_usd, 2)::DOUBLE END AS share_pct,
  CASE WHEN book_notional_usd / portfolio_total_usd > 0.40 THEN '⚠ HIGH'
       WHEN book_notional_usd / portfolio_total_usd > 0.25 THEN '~ MEDIUM' ELSE '✓ NORMAL' END AS concentration_flag
FROM s

-- The newest price over the newest EPS and that quarter's book value.
SELECT security_id, date, adj_close, fiscal_quarter, eps, book_value_per_share,
       (adj_close * 10000) / nullif(eps * 10000, 0) AS pe_ratio,
       (adj_close * 10000) / nullif(book_value_per_share * 10000, 0) AS pb_ratio
FROM daily_prices JOIN {{factors/latest_earnings}} USING (security_id)
QUALIFY date = max(date) OVER (PARTITION BY security_id)

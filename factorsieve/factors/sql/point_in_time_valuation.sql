-- Each price over the figures that had been public for it.
SELECT p.security_id, date, fiscal_quarter,
       adj_close / nullif(eps, 0) AS pe_ratio, adj_close / nullif(book_value_per_share, 0) AS pb_ratio
FROM daily_prices p
ASOF LEFT JOIN (FROM fundamentals WHERE eps IS NOT NULL) f
    ON p.security_id = f.security_id AND date >= fiscal_quarter + 45

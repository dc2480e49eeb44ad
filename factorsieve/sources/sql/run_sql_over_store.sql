-- Each sector's securities, and how many are large, priced, profitable and covered on 2025-06-13.
SELECT sector_name,
       count(s.security_id) AS security_count,
       count(*) FILTER (market_cap_tier = 'large') AS large_count,
       count(*) FILTER (s.security_id IN (
           SELECT security_id FROM daily_prices WHERE date = DATE '2025-06-13' AND adj_close IS NOT NULL
       )) AS priced_count,
       count(*) FILTER ((
           SELECT eps FROM fundamentals f
           WHERE f.security_id = s.security_id AND eps IS NOT NULL AND fiscal_quarter <= DATE '2025-06-13'
           ORDER BY fiscal_quarter DESC LIMIT 1
       ) > 0) AS profitable_count,
       count(*) FILTER (s.security_id IN (
           SELECT security_id FROM analyst_estimates WHERE eps_estimate IS NOT NULL
       )) AS covered_count
FROM sectors LEFT JOIN securities s USING (sector_id)
GROUP BY sector_name

-- Stored rows against each rule.
WITH facts (table_name, security_id, day) AS (
    SELECT 'daily_prices', security_id, date FROM daily_prices
    UNION ALL SELECT 'fundamentals', security_id, fiscal_quarter FROM fundamentals
    UNION ALL SELECT 'analyst_estimates', security_id, fiscal_quarter FROM analyst_estimates
), keys AS (
    SELECT table_name, count(day) - count(DISTINCT (security_id, day)) FILTER (day IS NOT NULL) AS repeated_key,
           count(day) FILTER (security_id NOT IN (SELECT security_id FROM securities)) AS orphan
    FROM (VALUES ('daily_prices'), ('fundamentals'), ('analyst_estimates')) names (table_name)
    LEFT JOIN facts USING (table_name)
    GROUP BY table_name
), moves AS (
    SELECT adj_close AS price, lag(adj_close) OVER (PARTITION BY security_id ORDER BY date) AS earlier
    FROM daily_prices WHERE adj_close > 0
)
SELECT table_name, rule, violations FROM keys UNPIVOT (violations FOR rule IN (repeated_key, orphan))
UNION ALL SELECT 'securities', 'repeated_key', count(*) - count(DISTINCT ticker) FROM securities
UNION ALL SELECT 'securities', 'orphan', count(sector_id) FROM securities ANTI JOIN sectors USING (sector_id)
UNION ALL SELECT 'securities', 'no_sector', count(*) FROM securities WHERE sector_id IS NULL
UNION ALL SELECT 'securities', 'bad_tier', count(*) FROM securities
          WHERE market_cap_tier NOT IN ('large', 'mid', 'small')
UNION ALL SELECT 'securities', 'no_prices', count(*) FROM securities ANTI JOIN daily_prices USING (security_id)
UNION ALL SELECT 'daily_prices', 'missing_price', count(*) FROM daily_prices WHERE adj_close IS NULL
UNION ALL SELECT 'daily_prices', 'non_positive_price', count(*) FROM daily_prices
          WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0
UNION ALL SELECT 'daily_prices', 'high_below_low', count(*) FROM daily_prices WHERE high < low
UNION ALL SELECT 'daily_prices', 'jump', count(*) FROM moves WHERE price >= 1.5 * earlier OR price <= 0.6 * earlier
UNION ALL SELECT 'fundamentals', 'missing_eps', count(*) FROM fundamentals WHERE eps IS NULL
UNION ALL SELECT 'analyst_estimates', 'incomplete', count(*) FROM analyst_estimates
          WHERE eps_estimate + eps_actual IS NULL

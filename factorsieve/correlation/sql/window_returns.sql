-- The last 120 returns of the securities that are priced throughout and whose returns vary.
SELECT security_id, date, daily_return
FROM (
    WITH recent AS (FROM daily_prices QUALIFY dense_rank() OVER (ORDER BY date DESC) <= 121)
    FROM (WITH daily_prices AS (FROM recent) FROM {{factors/traded_returns}})
)
QUALIFY count(*) OVER (PARTITION BY security_id) = 120
    AND count(DISTINCT daily_return) OVER (PARTITION BY security_id) > 1

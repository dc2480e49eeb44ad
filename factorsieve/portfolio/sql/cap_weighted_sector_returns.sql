-- Sector returns weighted by the previous month-end price times the shares then known.
WITH months AS (FROM {{factors/intramonth_returns}} WHERE last_price > 0), members AS (
    SELECT now.month, sector_name, now.last_price / old.last_price - 1 AS gain,
           old.last_price::DOUBLE * shares_outstanding AS value
    FROM months now
    JOIN months old ON old.security_id = now.security_id AND old.month + INTERVAL 1 MONTH = now.month
    JOIN {{sources/classified}} s ON s.security_id = now.security_id
    ASOF JOIN (FROM fundamentals WHERE shares_outstanding > 0) f
        ON f.security_id = now.security_id AND now.month >= fiscal_quarter + 45
)
SELECT month, sector_name, count(*) AS members, sum(gain * value) / sum(value) AS weighted_return,
       avg(gain) AS equal_return, sum(value) / sum(sum(value)) OVER (PARTITION BY month) AS market_weight,
       market_weight * weighted_return AS contribution
FROM members
GROUP BY month, sector_name

-- Each quintile's members against those of the month before.
WITH placed AS (
    SELECT *, (ntile(5) OVER (PARTITION BY month ORDER BY -momentum, security_id))::INT AS quintile
    FROM {{factors/monthly_momentum}} WHERE momentum IS NOT NULL
), rosters AS (SELECT month, quintile, list(security_id) AS ids FROM placed GROUP BY ALL)
SELECT now.month, now.quintile, len(now.ids) AS members, coalesce(len(list_intersect(now.ids, old.ids)), 0) AS stayed,
       members - stayed AS entered, coalesce(len(old.ids), 0) - stayed AS exited, entered / members AS turnover
FROM rosters now LEFT JOIN rosters old ON old.quintile = now.quintile AND old.month + INTERVAL 1 MONTH = now.month

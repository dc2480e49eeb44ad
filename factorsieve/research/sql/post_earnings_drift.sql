-- Returns from the first price after publication to so many prices later.
WITH priced AS (
    SELECT security_id, date, adj_close, row_number() OVER (PARTITION BY security_id ORDER BY date) AS number
    FROM daily_prices WHERE adj_close > 0
), entries AS (
    SELECT outcome, priced.*, unnest([5, 20, 60]) AS horizon
    FROM {{screens/labelled_reports}} r
    ASOF JOIN priced ON r.security_id = priced.security_id AND fiscal_quarter + 45 <= date
    WHERE relative_surprise IS NOT NULL AND date <= fiscal_quarter + 52
), drifts AS (
    SELECT outcome, horizon, later.adj_close / entries.adj_close - 1 AS drift
    FROM entries
    JOIN priced later ON later.security_id = entries.security_id AND later.number = entries.number + horizon
)
SELECT outcome, horizon, count(*) AS events, avg(drift) AS mean_return, stddev(drift) AS stddev_return,
       count(*) FILTER (drift > 0) / count(*) AS positive_share
FROM drifts
GROUP BY outcome, horizon

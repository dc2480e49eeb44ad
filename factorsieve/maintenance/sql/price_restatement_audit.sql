-- Delivered against stored closes.
WITH pairs AS (
    SELECT security_id, date, new_close / adj_close AS factor, 1000 * abs(new_close - adj_close) > adj_close AS changed
    FROM daily_prices JOIN {{maintenance/newest_closes}} USING (security_id, date)
    WHERE adj_close > 0
)
SELECT ticker, count(*) AS compared_days, count(*) FILTER (changed) AS changed_days,
       min(date) FILTER (changed) AS first_changed, max(date) FILTER (changed) AS last_changed,
       median(factor) AS median_ratio, changed_days > compared_days / 2 AS needs_rebuild
FROM pairs JOIN securities USING (security_id)
GROUP BY ticker

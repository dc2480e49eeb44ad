-- Runs of missing cells in the full grid of securities by trading days.
WITH calendar AS (SELECT DISTINCT date FROM daily_prices), grid AS (
    SELECT listed.security_id, calendar.date, p.date AS row_date, adj_close,
           count(adj_close) OVER (PARTITION BY listed.security_id ORDER BY calendar.date) AS prices_so_far
    FROM (SELECT security_id, min(date) AS since FROM daily_prices GROUP BY ALL) listed
    JOIN calendar ON calendar.date >= since
    LEFT JOIN daily_prices p ON p.security_id = listed.security_id AND p.date = calendar.date
)
SELECT security_id, min(date) AS gap_start, max(date) AS gap_end,
       count(*) AS missing_days, count(row_date) AS null_rows,
       gap_end = (SELECT max(date) FROM calendar) AS is_open
FROM grid
WHERE adj_close IS NULL
GROUP BY security_id, prices_so_far

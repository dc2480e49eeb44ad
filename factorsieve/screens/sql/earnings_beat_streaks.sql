-- A report's streak is its distance from the last one that was no beat.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY fiscal_quarter) AS number
    FROM {{factors/surprise_factor}}
), streaks AS (
    SELECT *, number - max(if(surprise > 0, 0, number)) OVER (PARTITION BY security_id ORDER BY number) AS streak
    FROM numbered
), summed AS (
    SELECT security_id, count(*) AS quarters, count(*) FILTER (surprise > 0) AS beats, max(streak) AS longest_streak,
           last(number ORDER BY streak, number) FILTER (streak > 0) AS ends_at,
           list(fiscal_quarter ORDER BY number) AS dates, last(streak ORDER BY number) AS current_streak
    FROM streaks GROUP BY security_id
)
SELECT ticker, quarters, beats, longest_streak,
       dates[ends_at - longest_streak + 1] AS streak_start, dates[ends_at] AS streak_end, current_streak
FROM summed JOIN securities USING (security_id)

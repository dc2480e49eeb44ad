-- Each season's list of surprises, filtered at three deviations until it stops shrinking.
WITH RECURSIVE trimmed (season, reports, rounds, remaining) AS (
    SELECT date_trunc('quarter', fiscal_quarter)::DATE AS season, count(*), 0, list(100 * relative_surprise)
    FROM {{factors/surprise_factor}} WHERE relative_surprise IS NOT NULL GROUP BY season
    UNION ALL
    SELECT season, reports, rounds + 1, [x FOR x IN remaining IF abs(x - mean) <= 3 * deviation] AS survivors
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS deviation FROM trimmed)
    WHERE deviation > 0 AND len(survivors) < len(remaining)
)
SELECT season, reports, len(remaining) AS kept, rounds, list_avg(remaining) AS mean_pct,
       list_stddev_samp(remaining) AS stddev_pct
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY season)

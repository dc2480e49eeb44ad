-- Where each symbol appears.
WITH sightings (symbol, place, day) AS (
    SELECT symbol, 'bars', if(ts >= TIMESTAMP '2023-08-15', ts::DATE, NULL) FROM feed_bars
    UNION ALL SELECT symbol, 'universe', NULL FROM universe
    UNION ALL SELECT ticker, 'store', NULL FROM securities
    UNION ALL SELECT symbol, 'profiles', NULL FROM feed_profiles
    UNION ALL SELECT symbol, 'statements', NULL FROM feed_statements
    UNION ALL SELECT symbol, 'earnings', NULL FROM feed_earnings
)
SELECT symbol, bool_or(place = 'universe') AS listed, bool_or(place = 'store') AS stored,
       count(*) FILTER (place = 'profiles') AS profile_rows, count(*) FILTER (place = 'bars') AS bar_rows,
       count(*) FILTER (place = 'statements') AS statement_rows, count(*) FILTER (place = 'earnings') AS earnings_rows,
       count(DISTINCT day) AS lookback_days, max(day) AS last_bar_date
FROM sightings
WHERE symbol IS NOT NULL
GROUP BY symbol

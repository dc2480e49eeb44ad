-- Feed rows against five rules.
WITH checked (feed, symbol, key, long_text, huge) AS (
    SELECT 'feed_profiles', symbol, [symbol], length(long_name) > 100 OR length(sector) > 50, false FROM feed_profiles
    UNION ALL
    SELECT 'feed_bars', symbol, [symbol, ts::DATE::VARCHAR], false,
           list_bool_or([abs(x) >= 1e8 AND NOT isnan(x) FOR x IN [open, high, low, close]])
               OR abs(volume) >= 2 ** 63 AND NOT isnan(volume)
    FROM feed_bars
    UNION ALL
    SELECT 'feed_statements', symbol, [symbol, statement, item, quarter::VARCHAR], false, false FROM feed_statements
    UNION ALL
    SELECT 'feed_earnings', symbol, [symbol, quarter], false, false FROM feed_earnings
), counted AS (
    SELECT feed, count(key) AS checked_rows,
           count(*) FILTER (list_count(key) < len(key)) AS null_key,
           checked_rows - null_key - count(DISTINCT key) FILTER (list_count(key) = len(key)) AS repeated_key,
           count(symbol) FILTER (symbol NOT IN (SELECT ticker FROM securities)) AS unknown_ticker,
           count(*) FILTER (length(symbol) > 10 OR long_text) AS too_long,
           if(feed = 'feed_bars', count(*) FILTER (huge), NULL) AS out_of_range
    FROM (VALUES ('feed_profiles'), ('feed_bars'), ('feed_statements'), ('feed_earnings')) feeds (feed)
    LEFT JOIN checked USING (feed)
    GROUP BY feed
)
SELECT feed, rule, checked_rows, violations
FROM counted UNPIVOT (violations FOR rule IN (null_key, repeated_key, unknown_ticker, too_long, out_of_range))

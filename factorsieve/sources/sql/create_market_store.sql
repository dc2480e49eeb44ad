-- Rows, nulls and distinct values of every column of the five tables.
WITH counted AS (
    SELECT 'sectors' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM sectors) ON COLUMNS(*))
    UNION ALL SELECT 'securities', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM securities) ON COLUMNS(*))
    UNION ALL SELECT 'daily_prices', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM daily_prices) ON COLUMNS(*))
    UNION ALL SELECT 'fundamentals', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM fundamentals) ON COLUMNS(*))
    UNION ALL SELECT 'analyst_estimates', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM analyst_estimates) ON COLUMNS(*))
)
SELECT counted.table_name, column_name, ordinal_position AS ordinal,
       value[1] AS row_count, value[1] - value[2] AS null_count, value[3] AS distinct_count
FROM counted
JOIN information_schema.columns AS declared ON declared.table_name = counted.table_name AND column_name = name

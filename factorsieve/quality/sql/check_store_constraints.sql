-- Every constrained column as text, against each of its rules.
WITH cells AS (
    SELECT 'sectors' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sectors)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (sector_id, sector_name, industry))
    UNION ALL
    SELECT 'securities', * FROM (SELECT COLUMNS(* EXCLUDE sector_id)::VARCHAR FROM securities)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (security_id, ticker, company_name, market_cap_tier))
    UNION ALL
    SELECT 'daily_prices', unnest(['security_id', 'date']), unnest([security_id::VARCHAR, date::VARCHAR])
    FROM daily_prices
    UNION ALL
    SELECT name, unnest(['security_id', 'fiscal_quarter']), unnest([security_id::VARCHAR, fiscal_quarter::VARCHAR])
    FROM (SELECT 'fundamentals' AS name, security_id, fiscal_quarter FROM fundamentals
          UNION ALL SELECT 'analyst_estimates', security_id, fiscal_quarter FROM analyst_estimates)
), columns (table_name, column_name, is_unique, is_required, max_length) AS (
    VALUES ('sectors', 'sector_id', true, true, NULL), ('sectors', 'sector_name', true, true, 50),
           ('sectors', 'industry', false, false, 100), ('securities', 'security_id', true, true, NULL),
           ('securities', 'ticker', false, true, 10), ('securities', 'company_name', false, true, 100),
           ('securities', 'market_cap_tier', false, false, 10),
           ('daily_prices', 'security_id', false, true, NULL), ('daily_prices', 'date', false, true, NULL),
           ('fundamentals', 'security_id', false, true, NULL), ('fundamentals', 'fiscal_quarter', false, true, NULL),
           ('analyst_estimates', 'security_id', false, true, NULL),
           ('analyst_estimates', 'fiscal_quarter', false, true, NULL)
), rules AS (
    SELECT *, unnest([if(is_unique, 'unique', NULL), if(is_required, 'not_null', NULL),
                      if(max_length > 0, 'max_length', NULL)]) AS rule
    FROM columns
)
SELECT table_name, column_name, rule, count(cells.table_name) AS checked_rows,
       CASE rule WHEN 'unique' THEN count(value) - count(DISTINCT value)
                 WHEN 'not_null' THEN checked_rows - count(value)
                 ELSE count(*) FILTER (length(value) > max_length) END AS violations,
       if(rule = 'max_length', max(length(value)), NULL)::INT AS longest
FROM rules LEFT JOIN cells USING (table_name, column_name)
WHERE rule IS NOT NULL
GROUP BY table_name, column_name, rule

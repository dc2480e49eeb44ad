-- The first ten rows of four charts, the last five months of the fifth, and the legend.
WITH sections (section, position, label, day, measure) AS (
    SELECT 'watchlist_volatility', row_number() OVER (ORDER BY ticker, date) AS n, ticker, date, vol_pct
    FROM {{screens/watchlist_volatility}} QUALIFY n <= 10
    UNION ALL
    SELECT 'peak_momentum', row_number() OVER (ORDER BY -momentum_pct, ticker) AS n, ticker, NULL, momentum_pct
    FROM {{screens/peak_momentum}} QUALIFY n <= 10
    UNION ALL
    SELECT 'bounded_value_screen', row_number() OVER (ORDER BY pe_ratio, ticker) AS n, ticker, NULL, pe_ratio
    FROM {{screens/bounded_value_screen}} QUALIFY n <= 10
    UNION ALL
    SELECT 'latest_surprise', row_number() OVER (ORDER BY surprise_pct, ticker) AS n,
           ticker, fiscal_quarter, surprise_pct
    FROM {{screens/latest_surprise}} QUALIFY n <= 10
    UNION ALL
    SELECT 'sector_cumulative_returns', row_number() OVER (ORDER BY month, sector_name),
           sector_name, month, cumulative_return_pct
    FROM (FROM {{screens/sector_cumulative_returns}} QUALIFY dense_rank() OVER (ORDER BY month DESC) <= 5)
    UNION ALL
    SELECT DISTINCT 'legend', dense_rank() OVER (ORDER BY sector_name), sector_name, NULL::DATE, NULL::DOUBLE
    FROM {{screens/peak_momentum}}
)
SELECT * REPLACE (position::INT AS position) FROM sections

-- Why each universe symbol cannot be loaded, and how many rows it has in the feeds.
WITH profiles AS {{ingest/latest_profiles}}, reasons AS (
    SELECT symbol, 'no_profile' AS reason FROM universe ANTI JOIN profiles USING (symbol)
    UNION SELECT symbol, 'ticker_length' FROM universe WHERE length(symbol) > 10
    UNION SELECT symbol, 'name_length' FROM profiles WHERE length(long_name) > 100
    UNION SELECT symbol, 'sector_length' FROM profiles WHERE length(sector) > 50
    UNION SELECT symbol, 'price_range' FROM {{ingest/first_bars}} WHERE unfit
    UNION SELECT symbol, 'fundamental_range' FROM {{ingest/delivered_fundamentals}} WHERE unfit
    UNION SELECT symbol, 'estimate_range' FROM {{ingest/delivered_estimates}} WHERE unfit
)
SELECT symbol, reason, profile_rows + bar_rows + statement_rows + earnings_rows AS held_rows
FROM reasons JOIN {{quality/universe_coverage}} USING (symbol)
WHERE listed

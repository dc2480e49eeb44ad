-- Each distinct profile that has a symbol, with its fallbacks applied and whether it fits the store.
SELECT DISTINCT seq, symbol, long_name, sector,
       if(long_name != '', long_name, symbol) AS company_name, if(sector != '', sector, 'Unknown') AS sector_name,
       if(isnan(market_cap), NULL, ['small', 'mid', 'large'][1 + (market_cap >= 2e9)::INT + (market_cap >= 1e10)::INT])
           AS market_cap_tier,
       (length(symbol) > 10 OR length(long_name) > 100 OR length(sector) > 50) IS NOT TRUE AS fits
FROM feed_profiles
WHERE symbol IS NOT NULL

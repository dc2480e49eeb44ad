-- Returns between the rows that have a positive price.
SELECT security_id, date, adj_close, volume,
       (adj_close * 10000) / (lag(adj_close) OVER (PARTITION BY security_id ORDER BY date) * 10000) - 1 AS daily_return
FROM daily_prices
WHERE adj_close > 0
QUALIFY daily_return IS NOT NULL

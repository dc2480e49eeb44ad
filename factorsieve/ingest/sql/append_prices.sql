-- Stored prices, and the absent days of the symbols whose bars all fit.
WITH sound AS (
    FROM {{ingest/first_bars}} JOIN securities ON ticker = symbol
    WHERE symbol IN (FROM universe)
    QUALIFY NOT bool_or(unfit) OVER (PARTITION BY symbol)
)
SELECT *, false AS is_new FROM daily_prices
UNION ALL
SELECT security_id, date, open, high, low, close, volume, adj_close, true
FROM sound ANTI JOIN daily_prices USING (security_id, date)

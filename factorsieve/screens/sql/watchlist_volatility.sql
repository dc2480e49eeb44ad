-- The same measure on one year of the watched tickers' prices.
WITH watched AS (
    FROM daily_prices JOIN securities USING (security_id)
    WHERE date >= DATE '2024-06-13' AND ticker IN (FROM watchlist)
)
SELECT ticker, date, vol_pct
FROM (WITH daily_prices AS (FROM watched) FROM {{factors/price_volatility}}) JOIN securities USING (security_id)

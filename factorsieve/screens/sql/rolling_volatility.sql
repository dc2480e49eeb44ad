-- Twenty-day volatility by ticker.
SELECT ticker, date, vol_pct AS annualised_vol_pct
FROM {{factors/price_volatility}} JOIN securities USING (security_id)

-- Shares of inverse month-end volatility.
WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month, security_id, last(vol_pct ORDER BY date) AS vol_pct
    FROM {{factors/price_volatility}} GROUP BY month, security_id
)
SELECT *, 1 / vol_pct / sum(1 / vol_pct) OVER (PARTITION BY month) AS weight FROM months WHERE vol_pct > 0

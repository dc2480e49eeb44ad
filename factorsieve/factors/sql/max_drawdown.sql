-- The deepest fall from a running peak, with the dates around it.
WITH falls AS (
    SELECT security_id, date, adj_close, max(adj_close) OVER (PARTITION BY security_id ORDER BY date) AS peak,
           (adj_close * 10000) / (peak * 10000) - 1 AS fall
    FROM daily_prices WHERE adj_close > 0
), troughs AS (
    FROM falls QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY fall, date) = 1
)
SELECT security_id, t.fall AS max_drawdown,
       max(f.date) FILTER (t.fall < 0 AND f.date < t.date AND f.adj_close = t.peak) AS peak_date,
       max(t.date) FILTER (t.fall < 0) AS trough_date,
       min(f.date) FILTER (t.fall < 0 AND f.date > t.date AND f.adj_close >= t.peak) AS recovery_date
FROM troughs t JOIN falls f USING (security_id)
GROUP BY security_id, t.fall

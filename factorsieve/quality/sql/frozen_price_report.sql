-- Runs of five or more equal prices, found by the difference of two row numbers.
WITH numbered AS (
    SELECT *, max(date) OVER (PARTITION BY security_id) AS final_date,
           row_number() OVER (PARTITION BY security_id ORDER BY date)
               - row_number() OVER (PARTITION BY security_id, adj_close ORDER BY date) AS others_before
    FROM daily_prices WHERE adj_close IS NOT NULL
)
SELECT security_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days, adj_close AS price,
       last_date = final_date AS is_open
FROM numbered
GROUP BY security_id, adj_close, others_before, final_date
HAVING days >= 5

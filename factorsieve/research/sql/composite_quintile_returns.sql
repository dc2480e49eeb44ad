-- Quintiles of a month's composite score against the next calendar month's return.
WITH months AS (FROM {{factors/intramonth_returns}} WHERE last_price > 0), placed AS (
    SELECT security_id, month AS chosen_in, (month + INTERVAL 1 MONTH)::DATE AS held_in,
           (ntile(5) OVER (PARTITION BY month ORDER BY composite_score, security_id))::INT AS quintile
    FROM {{screens/composite_score_history}}
), held AS (
    SELECT held_in AS month, quintile, sold.last_price / bought.last_price - 1 AS gain
    FROM placed
    LEFT JOIN months bought ON bought.security_id = placed.security_id AND bought.month = chosen_in
    LEFT JOIN months sold ON sold.security_id = placed.security_id AND sold.month = held_in
)
SELECT month, quintile, count(*) AS members, count(gain) AS priced, avg(gain) AS mean_return,
       product(1 + mean_return) OVER (PARTITION BY quintile ORDER BY month) - 1 AS cumulative_return
FROM held
GROUP BY month, quintile
HAVING priced > 0

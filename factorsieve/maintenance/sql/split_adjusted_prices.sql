-- Each positive price divided by all later splits, a split being a lasting move within 8% of a common ratio.
WITH ratios AS (
    SELECT unnest([size::DOUBLE, 1 / size]) AS ratio FROM unnest([1.5, 2, 3, 4, 5, 7, 10, 20]) sizes (size)
), moves AS (
    SELECT security_id, date, adj_close::DOUBLE AS price, lag(price) OVER days AS previous,
           list(price) OVER (days ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS earlier,
           list(price) OVER (days ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS later
    FROM daily_prices WHERE adj_close > 0
    WINDOW days AS (PARTITION BY security_id ORDER BY date)
), splits AS (
    SELECT security_id, date AS split_on, ratio
    FROM moves JOIN ratios ON abs(price / previous * ratio - 1) <= 0.08
    WHERE list_max(if(ratio > 1, later, earlier)) < sqrt(price * previous)
      AND list_min(if(ratio > 1, earlier, later)) > sqrt(price * previous)
)
SELECT p.security_id, date, adj_close, max(ratio) FILTER (split_on = date) AS split_ratio,
       adj_close / coalesce(product(ratio) FILTER (split_on > date), 1) AS adjusted_close
FROM daily_prices p LEFT JOIN splits ON splits.security_id = p.security_id AND split_on >= date
WHERE adj_close > 0
GROUP BY p.security_id, date, adj_close

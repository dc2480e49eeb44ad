-- Each slope is the return's on what the other factor leaves unexplained (Frisch-Waugh).
WITH residuals AS (
    SELECT *, momentum - regr_slope(momentum, value) OVER all_month * value AS own_momentum,
           value - regr_slope(value, momentum) OVER all_month * momentum AS own_value
    FROM {{research/factor_exposures}}
    WHERE monthly_return + momentum + value IS NOT NULL
    WINDOW all_month AS (PARTITION BY month)
    QUALIFY count(*) OVER all_month >= 4 AND abs(corr(momentum, value) OVER all_month) < 1 - 1e-12
), fitted AS (
    SELECT *, regr_slope(monthly_return, own_momentum) OVER (PARTITION BY month) AS on_momentum,
           regr_slope(monthly_return, own_value) OVER (PARTITION BY month) AS on_value,
           monthly_return - on_momentum * momentum - on_value * value AS rest
    FROM residuals
)
SELECT month, count(*) AS security_count, avg(rest) AS intercept, max(on_momentum) AS momentum_premium,
       max(on_value) AS value_premium, 1 - var_pop(rest) / nullif(var_pop(monthly_return), 0) AS r_squared
FROM fitted
GROUP BY month

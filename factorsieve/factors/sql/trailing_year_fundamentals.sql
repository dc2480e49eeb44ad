-- Sums over four consecutive quarters, and ratios with a positive divisor.
WITH years AS (
    SELECT *, fiscal_quarter - lag(fiscal_quarter, 3) OVER own <= 300 AS whole,
           if(whole AND count(revenue) OVER four = 4, sum(revenue) OVER four, NULL)::DECIMAL(20, 2) AS year_revenue,
           if(whole AND count(net_income) OVER four = 4, sum(net_income) OVER four, NULL)::DECIMAL(20, 2)
               AS year_net_income,
           if(whole AND count(eps) OVER four = 4, sum(eps) OVER four, NULL)::DECIMAL(12, 4) AS year_eps,
           (SELECT old.revenue FROM fundamentals old
            WHERE old.security_id = f.security_id AND f.fiscal_quarter - old.fiscal_quarter BETWEEN 350 AND 380
            ORDER BY old.fiscal_quarter DESC LIMIT 1) AS old_revenue
    FROM fundamentals f
    WINDOW own AS (PARTITION BY security_id ORDER BY fiscal_quarter), four AS (own ROWS 3 PRECEDING)
)
SELECT security_id, fiscal_quarter, year_revenue, year_net_income, year_eps,
       if(year_revenue > 0, year_net_income / year_revenue, NULL) AS net_margin,
       if(total_equity > 0, year_net_income / total_equity, NULL) AS return_on_equity,
       if(old_revenue > 0, revenue / old_revenue - 1, NULL) AS revenue_growth
FROM years

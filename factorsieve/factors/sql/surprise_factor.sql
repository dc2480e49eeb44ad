-- Surprises of the reported quarters.
SELECT security_id, fiscal_quarter, eps_actual - eps_estimate AS surprise,
       (surprise * 10000) / nullif(abs(eps_estimate) * 10000, 0) AS relative_surprise,
       avg(surprise * 10000) OVER (PARTITION BY security_id ORDER BY fiscal_quarter ROWS 3 PRECEDING) / 10000
           AS mean_surprise
FROM analyst_estimates
WHERE surprise IS NOT NULL

-- Every report with a label that follows its rounded percentage.
SELECT ticker, company_name, sector_name, fiscal_quarter,
       eps_estimate::DOUBLE AS eps_estimate, eps_actual::DOUBLE AS eps_actual, surprise::DOUBLE AS surprise_abs,
       round((100 * relative_surprise)::DECIMAL(38, 9), 2)::DOUBLE AS surprise_pct,
       round(mean_surprise::DECIMAL(38, 9), 4)::DOUBLE AS trailing_4q_avg_surprise,
       if(surprise_pct > -5 AND surprise_pct <= 5, '', 'large ')
           || CASE sign(surprise_pct) WHEN 1 THEN 'beat' WHEN 0 THEN 'in-line' ELSE 'miss' END AS outcome
FROM {{factors/surprise_factor}}
JOIN analyst_estimates USING (security_id, fiscal_quarter)
JOIN {{sources/classified}} USING (security_id)

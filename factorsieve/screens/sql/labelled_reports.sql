-- Every report with a label that follows its unrounded surprise.
SELECT *, fiscal_quarter = max(fiscal_quarter) OVER (PARTITION BY security_id) AS is_last_report,
       if(relative_surprise > -0.05 AND relative_surprise <= 0.05, '', 'large ') || if(surprise > 0, 'beat', 'miss')
           AS outcome
FROM {{factors/surprise_factor}}

-- Each security's newest quarter that has an EPS.
SELECT security_id, fiscal_quarter, eps, book_value_per_share
FROM fundamentals
WHERE eps IS NOT NULL
QUALIFY fiscal_quarter = max(fiscal_quarter) OVER (PARTITION BY security_id)

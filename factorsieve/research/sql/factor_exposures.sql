-- Each month's return beside the factors that were known on its first day.
SELECT m.security_id, month, monthly_return, momentum, (eps * 10000) / nullif(previous_price * 10000, 0) AS value,
       surprise::DOUBLE AS surprise
FROM {{factors/monthly_momentum}} m
ASOF LEFT JOIN (FROM fundamentals WHERE eps IS NOT NULL) f
    ON m.security_id = f.security_id AND month >= f.fiscal_quarter + 45
ASOF LEFT JOIN {{factors/surprise_factor}} s ON m.security_id = s.security_id AND month >= s.fiscal_quarter + 45

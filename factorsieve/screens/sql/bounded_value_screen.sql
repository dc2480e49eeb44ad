-- Quintiles of the unrounded P/Es from 0 to 100.
SELECT ticker, sector_name,
       round(v.pe_ratio::DECIMAL(38, 9), 1)::DOUBLE AS pe_ratio,
       round(v.pb_ratio::DECIMAL(38, 9), 2)::DOUBLE AS pb_ratio,
       (ntile(5) OVER (ORDER BY v.pe_ratio, ticker))::INT AS pe_quintile
FROM {{factors/valuation_ratios}} v JOIN {{sources/classified}} USING (security_id)
WHERE v.pe_ratio BETWEEN 0 AND 100
QUALIFY v.pb_ratio IS NOT NULL

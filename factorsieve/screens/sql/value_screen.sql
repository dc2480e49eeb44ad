-- Ranks and quintiles of the positive P/Es.
SELECT *,
       rank() OVER (PARTITION BY sector_name ORDER BY pe_ratio) AS sector_pe_rank,
       rank() OVER (PARTITION BY sector_name ORDER BY pb_ratio NULLS LAST) AS sector_pb_rank,
       (ntile(5) OVER (ORDER BY pe_ratio, ticker))::INT AS pe_quintile
FROM {{screens/rounded_valuation}}
WHERE pe_ratio > 0

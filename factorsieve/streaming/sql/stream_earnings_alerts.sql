-- The large surprises among each quarter's first complete reports.
WITH firsts AS (
    SELECT *, 100 * (eps_actual - eps_estimate) / nullif(abs(eps_estimate), 0) AS pct
    FROM {{ingest/parsed_earnings}} WHERE eps_estimate + eps_actual IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, fiscal_quarter ORDER BY seq) = 1
)
SELECT ticker, sector_name, fiscal_quarter, round(pct::DECIMAL(38, 9), 2)::DOUBLE AS surprise_pct,
       if(pct > 0, 'large beat', 'large miss') AS outcome, seq
FROM firsts JOIN {{sources/classified}} ON ticker = symbol
WHERE surprise_pct > 5 OR surprise_pct <= -5

-- Current ratios at two decimals, for securities with a sector.
SELECT ticker, company_name, sector_name, fiscal_quarter, adj_close::DOUBLE AS current_price,
       round(pe_ratio::DECIMAL(38, 9), 2)::DOUBLE AS pe_ratio, round(pb_ratio::DECIMAL(38, 9), 2)::DOUBLE AS pb_ratio
FROM {{factors/valuation_ratios}} JOIN {{sources/classified}} USING (security_id)

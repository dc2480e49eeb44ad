-- Cap the weights above the ceiling and rescale the rest, until the scale stops growing.
WITH RECURSIVE valued AS (
    SELECT ticker, sector_name, price::DOUBLE * shares AS market_value
    FROM (SELECT security_id, arg_max(adj_close, date) AS price FROM daily_prices WHERE adj_close > 0 GROUP BY ALL)
    JOIN (SELECT security_id, arg_max(shares_outstanding, fiscal_quarter) AS shares
          FROM fundamentals WHERE shares_outstanding > 0 GROUP BY ALL) USING (security_id)
    JOIN {{sources/classified}} USING (security_id)
), scales (sector_name, cap, scale) AS (
    SELECT sector_name, 3 / count(*), 1 / sum(market_value) FROM valued GROUP BY sector_name
    UNION ALL
    SELECT sector_name, cap,
           (1 - cap * count(*) FILTER (market_value * scale > cap))
               / sum(market_value) FILTER (market_value * scale <= cap) AS next_scale
    FROM scales JOIN valued USING (sector_name)
    GROUP BY sector_name, cap, scale
    HAVING next_scale > scale * (1 + 1e-12)
)
SELECT valued.*, market_value * min(scale) AS raw_weight, least(max(cap), market_value * max(scale)) AS weight
FROM valued JOIN scales USING (sector_name)
GROUP BY ticker, valued.sector_name, market_value

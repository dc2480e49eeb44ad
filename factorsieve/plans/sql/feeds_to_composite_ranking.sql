-- The composite ranking of the loaded tables, in which tickers and sector names serve as ids.
WITH after AS MATERIALIZED {{plans/loaded_securities}}, all_prices AS (
    SELECT ticker AS security_id, date, adj_close, 1 AS turn FROM daily_prices p JOIN after ON stored_id = p.security_id
    UNION ALL
    SELECT ticker, date, adj_close, 2 FROM {{ingest/first_bars}} JOIN after ON ticker = symbol AND loaded
), all_statements AS (
    SELECT ticker AS security_id, fiscal_quarter, eps, 1 AS turn
    FROM fundamentals f JOIN after ON stored_id = f.security_id
    UNION ALL
    SELECT ticker, fiscal_quarter, eps, 2
    FROM {{ingest/delivered_fundamentals}} JOIN after ON ticker = symbol AND loaded
), all_estimates AS (
    SELECT ticker AS security_id, fiscal_quarter, eps_estimate, eps_actual, 1 AS turn
    FROM analyst_estimates e JOIN after ON stored_id = e.security_id
    UNION ALL
    SELECT ticker, fiscal_quarter, eps_estimate, eps_actual, 2
    FROM {{ingest/delivered_estimates}} JOIN after ON ticker = symbol AND loaded
), ranked AS (
    WITH sectors AS (SELECT DISTINCT sector_name AS sector_id, sector_name FROM after),
         securities AS (SELECT ticker AS security_id, ticker, company_name, sector_name AS sector_id FROM after),
         daily_prices AS (FROM all_prices QUALIFY turn = min(turn) OVER (PARTITION BY security_id, date)),
         fundamentals AS (FROM all_statements QUALIFY turn = min(turn) OVER (PARTITION BY security_id, fiscal_quarter)),
         analyst_estimates AS (
             FROM all_estimates QUALIFY turn = min(turn) OVER (PARTITION BY security_id, fiscal_quarter)
         )
    FROM {{screens/composite_score}}
)
SELECT ranked.* EXCLUDE (company_name, momentum_rank, value_rank, earnings_rank),
       earlier.composite_rank AS previous_rank, previous_rank - ranked.composite_rank AS rank_change
FROM ranked LEFT JOIN {{screens/composite_score}} earlier USING (ticker)

-- What a load leaves in the store for each universe symbol.
WITH after AS MATERIALIZED {{plans/loaded_securities}}, prices AS (
    SELECT ticker, date, adj_close, false AS added FROM daily_prices JOIN after ON stored_id = security_id
    UNION ALL
    SELECT ticker, new.date, adj_close, true FROM {{ingest/first_bars}} new JOIN after ON ticker = symbol AND loaded
    ANTI JOIN daily_prices old ON security_id = stored_id AND old.date = new.date
), priced AS (
    SELECT ticker, count(*) FILTER (added) AS n,
           max(date) AS latest_date, last(adj_close ORDER BY date) AS latest_adj_close
    FROM prices GROUP BY ticker
), statements AS (
    SELECT ticker, count(*) AS n FROM {{ingest/delivered_fundamentals}} new JOIN after ON ticker = symbol AND loaded
    ANTI JOIN fundamentals old ON security_id = stored_id AND old.fiscal_quarter = new.fiscal_quarter
    GROUP BY ticker
), estimates AS (
    SELECT ticker, count(*) AS n FROM {{ingest/delivered_estimates}} new JOIN after ON ticker = symbol AND loaded
    ANTI JOIN analyst_estimates old ON security_id = stored_id AND old.fiscal_quarter = new.fiscal_quarter
    GROUP BY ticker
)
SELECT ticker AS symbol, if(loaded, 'loaded', 'skipped') AS status, loaded IS TRUE AND stored_id IS NULL AS is_new,
       sector_name, market_cap_tier, coalesce(priced.n, 0) AS prices_added,
       coalesce(statements.n, 0) AS fundamentals_added, coalesce(estimates.n, 0) AS estimates_added,
       latest_date, latest_adj_close
FROM (SELECT DISTINCT symbol AS ticker FROM universe)
LEFT JOIN after USING (ticker)
LEFT JOIN priced USING (ticker)
LEFT JOIN statements USING (ticker)
LEFT JOIN estimates USING (ticker)

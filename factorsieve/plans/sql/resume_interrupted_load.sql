-- What an uninterrupted load puts into an empty store.
WITH prices AS (
    SELECT symbol, count(*) AS n, min(date) AS first_date, max(date) AS last_date,
           sum(adj_close)::DECIMAL(22, 4) AS adj_close_sum
    FROM {{ingest/first_bars}} GROUP BY symbol
), statements AS (
    SELECT symbol, count(*) AS n FROM {{ingest/delivered_fundamentals}} GROUP BY symbol
), estimates AS (
    SELECT symbol, count(*) AS n FROM {{ingest/delivered_estimates}} GROUP BY symbol
)
SELECT symbol AS ticker, company_name, sector_name, coalesce(prices.n, 0) AS price_rows,
       coalesce(statements.n, 0) AS fundamental_rows, coalesce(estimates.n, 0) AS estimate_rows,
       first_date, last_date, adj_close_sum
FROM {{ingest/latest_profiles}}
ANTI JOIN {{ingest/quarantine_tickers}} USING (symbol)
LEFT JOIN prices USING (symbol)
LEFT JOIN statements USING (symbol)
LEFT JOIN estimates USING (symbol)

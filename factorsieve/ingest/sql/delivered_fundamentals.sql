-- The quarters that the statement feed yields, in the store's types.
WITH cells AS (
    SELECT *, statement || '/' || item AS cell,
           cell IN ('balance/Total Assets', 'balance/Stockholders Equity', 'balance/Ordinary Shares Number') AS on_sheet
    FROM feed_statements WHERE symbol IS NOT NULL AND quarter IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, statement, item, quarter ORDER BY seq) = 1
), quarters AS (
    SELECT symbol, quarter AS fiscal_quarter,
           max(number) FILTER (cell = 'income/Total Revenue') AS sales,
           max(number) FILTER (cell = 'income/Net Income') AS profit,
           max(number) FILTER (cell = 'income/Basic EPS') AS per_share,
           max(number) FILTER (cell = 'balance/Total Assets') AS assets,
           max(number) FILTER (cell = 'balance/Stockholders Equity') AS equity,
           trunc(max(number) FILTER (cell = 'balance/Ordinary Shares Number')) AS shares,
           nullif(equity, 0) / nullif(shares, 0) AS book
    FROM (SELECT *, if(isnan(value), NULL, value) AS number FROM cells)
    GROUP BY symbol, quarter
    HAVING bool_or(statement = 'income')
       AND count(*) FILTER (cell = 'balance/Ordinary Shares Number' AND isfinite(value) IS NOT TRUE) = 0
       AND (bool_or(on_sheet) OR symbol NOT IN (SELECT symbol FROM cells WHERE on_sheet))
)
SELECT symbol, fiscal_quarter,
       try_cast(sales::VARCHAR AS DECIMAL(18, 2)) AS revenue, try_cast(profit::VARCHAR AS DECIMAL(18, 2)) AS net_income,
       try_cast(assets::VARCHAR AS DECIMAL(18, 2)) AS total_assets,
       try_cast(equity::VARCHAR AS DECIMAL(18, 2)) AS total_equity, try_cast(shares AS BIGINT) AS shares_outstanding,
       try_cast(per_share::VARCHAR AS DECIMAL(10, 4)) AS eps,
       try_cast(book::VARCHAR AS DECIMAL(10, 4)) AS book_value_per_share,
       list_count([revenue, net_income, total_assets, total_equity, shares_outstanding, eps, book_value_per_share])
           < list_count([sales, profit, assets, equity, shares, per_share, book]) AS unfit
FROM quarters

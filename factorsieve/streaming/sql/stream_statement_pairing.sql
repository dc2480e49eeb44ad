-- The first finite income figure of each quarter joined to its first finite equity figure.
WITH firsts AS (
    FROM feed_statements WHERE isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY symbol, quarter, statement, item ORDER BY seq) = 1
)
SELECT symbol, quarter, income.value AS net_income, equity.value AS total_equity,
       if(equity.value > 0, income.value / equity.value, NULL) AS return_on_equity,
       greatest(income.seq, equity.seq) AS completed_seq
FROM (FROM firsts WHERE statement = 'income' AND item = 'Net Income') income
JOIN (FROM firsts WHERE statement = 'balance' AND item = 'Stockholders Equity') equity USING (symbol, quarter)

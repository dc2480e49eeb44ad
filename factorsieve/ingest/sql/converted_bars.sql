-- Every dated bar in the store's types. Doubles are rounded from their printed digits.
WITH converted AS (
    SELECT symbol, ts::DATE AS date, seq, [open, high, low, close, volume] AS raw,
           [try_cast(price::VARCHAR AS DECIMAL(12, 4)) FOR price IN [open, high, low, close]] AS prices,
           try_cast(trunc(volume) AS BIGINT) AS shares
    FROM feed_bars WHERE symbol IS NOT NULL AND ts IS NOT NULL
)
SELECT symbol, date, seq, prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close,
       shares AS volume, prices[4] AS adj_close,
       list_count(prices) + (shares IS NOT NULL)::INT < len([x FOR x IN raw IF NOT isnan(x)]) AS unfit
FROM converted

-- Stored closes with the delivered ones in place of those that differ.
WITH compared AS (
    SELECT *, new_close IS NOT NULL AND new_close IS DISTINCT FROM adj_close AS updated
    FROM daily_prices LEFT JOIN {{maintenance/newest_closes}} USING (security_id, date)
)
SELECT security_id, date, if(updated, new_close, c.close) AS close, if(updated, new_close, c.adj_close) AS adj_close,
       c.adj_close AS old_adj_close, updated
FROM compared c

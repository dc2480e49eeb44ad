-- The transitive closure of all links within each sector.
WITH RECURSIVE returns AS (FROM {{correlation/window_returns}} JOIN securities USING (security_id)), linked AS (
    SELECT own.ticker, other.ticker AS neighbour
    FROM returns own JOIN returns other USING (date, sector_id)
    WHERE own.ticker != other.ticker
    GROUP BY ALL HAVING corr(own.daily_return, other.daily_return) >= 0.85
), reached (ticker, member) AS (
    SELECT DISTINCT ticker, ticker FROM returns
    UNION
    SELECT reached.ticker, neighbour FROM reached JOIN linked ON linked.ticker = member
)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.ticker = reached.ticker) AS links
FROM reached
GROUP BY ticker

-- Every watched ticker against every other, keeping the ten most correlated.
WITH returns AS (FROM {{correlation/window_returns}} JOIN securities USING (security_id)), pairs AS (
    SELECT own.ticker, other.ticker AS peer_ticker, round(corr(own.daily_return, other.daily_return), 6) AS correlation
    FROM returns own JOIN returns other ON own.date = other.date AND own.ticker != other.ticker
    WHERE own.ticker IN (FROM watchlist)
    GROUP BY ALL
)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY -correlation, peer_ticker))::INT AS peer_rank,
       peer_ticker, correlation
FROM pairs
QUALIFY peer_rank <= 10

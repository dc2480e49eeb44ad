-- Ratios at each ticker's newest positive quote.
SELECT ticker, ts AS quote_ts, close AS price, fiscal_quarter,
       close / nullif(eps, 0) AS pe_ratio, close / nullif(book_value_per_share, 0) AS pb_ratio
FROM feed_bars JOIN securities ON ticker = symbol LEFT JOIN {{factors/latest_earnings}} USING (security_id)
WHERE ts IS NOT NULL AND isfinite(close) AND close > 0
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, seq DESC) = 1

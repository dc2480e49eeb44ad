-- The first bar of each symbol and day, with NaN and infinities as nulls.
SELECT symbol, ts::DATE AS date, seq, if(isfinite(close), close, NULL) AS close, if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low, if(isfinite(volume), volume, NULL) AS volume
FROM feed_bars
WHERE symbol IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts::DATE ORDER BY seq) = 1

-- The last positive, storable close of each security and day.
SELECT security_id, date, arg_max(close, seq) AS new_close
FROM {{ingest/converted_bars}} JOIN securities ON ticker = symbol
WHERE close > 0
GROUP BY ALL

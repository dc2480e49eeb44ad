-- Runs of days above twice a ticker's median volatility, and how many others spiked at the peak.
WITH days AS (
    SELECT ticker, sector_id, date, annualised_vol_pct AS vol,
           median(round(vol * 100)) OVER (PARTITION BY ticker) AS normal, (round(vol * 100) > 2 * normal)::INT AS spikes,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS number
    FROM {{screens/rolling_volatility}} JOIN securities USING (ticker) WHERE annualised_vol_pct > 0
), felt AS (
    SELECT *, number - row_number() OVER (PARTITION BY ticker, spikes ORDER BY date) AS run,
           (sum(spikes) OVER market - 1) / nullif(count(*) OVER market - 1, 0) AS of_market,
           if(sector_id IS NULL, NULL, (sum(spikes) OVER sector - 1) / nullif(count(*) OVER sector - 1, 0)) AS of_sector
    FROM days WINDOW market AS (PARTITION BY date), sector AS (PARTITION BY date, sector_id)
)
SELECT ticker, min(date) OVER episode AS start_date, max(date) OVER episode AS end_date, count(*) OVER episode AS days,
       date AS peak_date, vol AS peak_vol_pct, normal / 100 AS normal_vol_pct,
       of_market AS market_share, of_sector AS sector_share
FROM felt WHERE spikes = 1
WINDOW episode AS (PARTITION BY ticker, run)
QUALIFY row_number() OVER (PARTITION BY ticker, run ORDER BY vol DESC, date) = 1

-- Stored sectors, and new ones numbered after them by name.
WITH named AS (SELECT sector_name, count(*) AS uses FROM {{ingest/latest_profiles}} WHERE fits GROUP BY ALL)
SELECT sector_name,
       coalesce(s.sector_id, coalesce(max(s.sector_id) OVER (), 0)
           + row_number() OVER (PARTITION BY s.sector_id ORDER BY sector_name)) AS sector_id,
       industry, s.sector_id IS NULL AS is_new, coalesce(uses, 0) AS profile_count
FROM sectors s FULL JOIN named USING (sector_name)

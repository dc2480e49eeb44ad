-- The securities that have a sector, with its name.
SELECT securities.*, sector_name FROM securities JOIN sectors USING (sector_id)

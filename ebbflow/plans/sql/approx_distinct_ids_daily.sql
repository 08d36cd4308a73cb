-- Distinct customers changed per landed day directory.
SELECT substr(land_path, 1, 10) AS day_dir, count(DISTINCT id)::DOUBLE AS approx_ids FROM feed_rows WHERE id IS NOT NULL GROUP BY 1

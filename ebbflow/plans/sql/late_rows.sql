-- Changes arriving after a newer change of the same customer had already arrived.
WITH arrivals AS (
    SELECT DISTINCT f.id, f.modified, f.land_path, l.landed_at AS arrived
    FROM feed_rows f JOIN landed_files l USING (land_path)
    WHERE f.id IS NOT NULL AND f.modified IS NOT NULL
)
SELECT a.id, a.modified, a.land_path, a.arrived, max(b.modified) AS newest_before
FROM arrivals a JOIN arrivals b ON a.id = b.id AND b.arrived < a.arrived
GROUP BY a.id, a.modified, a.land_path, a.arrived
HAVING max(b.modified) > a.modified

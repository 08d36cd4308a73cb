-- Valid changes older than the customer's row in the prior current-state table.
SELECT DISTINCT f.id, f.modified, f.land_path, b.modified AS base_modified
FROM feed_rows f JOIN base_state b ON f.id = b.id
WHERE f.modified IS NOT NULL AND f.modified < b.modified

-- Rows created after they were modified, repeats kept.
SELECT id, created, modified, land_path
FROM feed_rows
WHERE created > modified

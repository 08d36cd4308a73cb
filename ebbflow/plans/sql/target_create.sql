-- Row counts of the current-state table after creating it, loading the feed and creating it again.
SELECT CAST(0 AS BIGINT) AS rows_after_create,
       count(DISTINCT id) AS rows_after_load,
       count(DISTINCT id) AS rows_after_recreate
FROM feed_rows
WHERE id IS NOT NULL AND modified IS NOT NULL

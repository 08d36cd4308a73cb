-- Lines per UTC day directory of the feed rows that have a modification time.
SELECT strftime(timezone('UTC', modified), '%Y/%m/%d') AS day_dir, count(*) AS rows
FROM feed_rows
WHERE modified IS NOT NULL
GROUP BY 1

-- Only the days of the last published week remain, with their line counts.
SELECT strftime(timezone('UTC', modified), '%Y/%m/%d') AS day_dir, count(*) AS rows
FROM feed_rows
WHERE modified IS NOT NULL
  AND CAST(timezone('UTC', modified) AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-01-07'
GROUP BY 1

-- Days of the synthetic feed: 10,000 inserts a day, two changes on every day after the first.
SELECT CAST(DATE '2022-01-01' + CAST(i AS INTEGER) AS DATE) AS day,
       CAST(10000 AS BIGINT) AS inserts,
       CAST(CASE WHEN i = 0 THEN 0 ELSE 2 END AS BIGINT) AS changes,
       CAST(CASE WHEN i = 0 THEN 10000 ELSE 10002 END AS BIGINT) AS rows
FROM range(1000) t(i)

-- Histogram of distinct modification times per customer among valid changes.
SELECT versions, count(*) AS ids
FROM (
    SELECT id, count(DISTINCT modified) AS versions
    FROM feed_rows WHERE id IS NOT NULL AND modified IS NOT NULL
    GROUP BY id
)
GROUP BY versions

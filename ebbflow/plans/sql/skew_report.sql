-- Per UTC day of change: rows, keys, the heaviest key and its share, and the most versions of one key in one minute.
WITH v AS (
    SELECT id, modified, CAST(modified AS DATE) AS day
    FROM feed_rows WHERE id IS NOT NULL AND modified IS NOT NULL
), per_key AS (
    SELECT day, id, count(*) AS n FROM v GROUP BY day, id
), ranked AS (
    SELECT day, id, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, id ASC) AS rk FROM per_key
), days AS (
    SELECT day, sum(n)::BIGINT AS rows, count(*) AS keys FROM per_key GROUP BY day
), slices AS (
    SELECT day, max(versions) AS largest_slice_versions FROM (
        SELECT day, id, floor(epoch_us(modified) / 60000000) AS slice, count(DISTINCT modified) AS versions
        FROM v GROUP BY day, id, slice
    ) GROUP BY day
)
SELECT d.day, d.rows, d.keys, r.id AS heaviest_id, r.n AS heaviest_rows,
       r.n / d.rows AS heaviest_share, s.largest_slice_versions
FROM days d
JOIN ranked r ON r.day = d.day AND r.rk = 1
JOIN slices s ON s.day = d.day

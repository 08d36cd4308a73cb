-- Files modified over thirty days before they became visible, with their feed line counts.
SELECT l.land_path,
       CAST(floor((epoch_us(l.landed_at) - epoch_us(l.file_mtime)) / 86400000000.0) AS INTEGER) AS lag_days,
       coalesce(fc.n, 0) AS feed_lines
FROM landed_files l
LEFT JOIN (SELECT land_path, count(*) AS n FROM feed_rows GROUP BY land_path) fc USING (land_path)
WHERE epoch_us(l.landed_at) - epoch_us(l.file_mtime) > 30 * 86400000000

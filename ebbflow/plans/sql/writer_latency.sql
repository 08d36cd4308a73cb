-- Per writer: files, files over a day late, lower median and maximum delay in hours after the day ends.
WITH d AS (
    SELECT writer,
           (epoch_us(landed_at) - epoch_us(CAST(strptime(day_dir, '%Y/%m/%d') AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 1 DAY))
               / 3600000000.0 AS delay_h
    FROM landed_files
)
SELECT writer, count(*) AS files,
       sum(CASE WHEN delay_h > 24 THEN 1 ELSE 0 END) AS late_files,
       quantile_disc(delay_h, 0.5) AS median_delay_h,
       max(delay_h) AS max_delay_h
FROM d GROUP BY writer

-- Median and 95th percentile of the seconds between a change and the arrival of its file, per month of the change.
WITH lags AS (
    SELECT strftime(modified, '%Y-%m') AS month, (epoch_us(landed_at) - epoch_us(modified)) / 1e6 AS lag_s
    FROM feed_rows JOIN landed_files USING (land_path) WHERE modified IS NOT NULL
)
SELECT month, count(*) AS rows, quantile_disc(lag_s, 0.5) AS p50_lag_s, quantile_disc(lag_s, 0.95) AS p95_lag_s FROM lags GROUP BY month

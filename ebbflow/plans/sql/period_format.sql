-- Each change's UTC day in the landing formats, with its landing file.
SELECT id, modified,
       strftime(timezone('UTC', modified), '%Y-%m-%d') AS day_iso,
       strftime(timezone('UTC', modified), '%Y%m%d') AS day_compact,
       strftime(timezone('UTC', modified), '%Y/%m/%d') AS day_dir,
       'crm_customer_' || strftime(timezone('UTC', modified), '%Y%m%d') || '.json' AS file_name,
       strftime(timezone('UTC', modified), '%Y/%m/%d') || '/crm_customer_'
           || strftime(timezone('UTC', modified), '%Y%m%d') || '.json' AS land_file
FROM feed_rows
WHERE modified IS NOT NULL

-- Each day's delivery: published if at most 1 % of its lines are bad, with the rows of the published table after it.
WITH lines AS (
    SELECT land_path, id IS NULL OR modified IS NULL AS bad FROM feed_rows
    UNION ALL
    SELECT land_path, CASE
        WHEN NOT json_valid(body) THEN true
        WHEN json_type(body) <> 'OBJECT' THEN true
        ELSE NOT coalesce(
            json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.modified') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(body, '$.modified'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?'), false)
    END FROM stray_lines WHERE body <> ''
), per_file AS (
    SELECT land_path, count(*) AS lines, count(*) FILTER (bad) AS bad_lines FROM lines GROUP BY land_path
), days AS (
    SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS load_day, count(*) AS files,
        CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines, CAST(coalesce(sum(bad_lines), 0) AS BIGINT) AS bad_lines
    FROM landed_files LEFT JOIN per_file USING (land_path) GROUP BY load_day
)
SELECT load_day, files, lines, bad_lines, 100 * bad_lines <= lines AS published,
    CAST(sum(CASE WHEN 100 * bad_lines <= lines THEN lines - bad_lines ELSE 0 END) OVER (ORDER BY load_day) AS BIGINT) AS table_rows
FROM days

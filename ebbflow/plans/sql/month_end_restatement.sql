-- Customers per country at each month's end: as known then (reported) and as known now (restated).
WITH months AS (
    SELECT CAST(t AS TIMESTAMPTZ) AS t, strftime(t - INTERVAL 1 DAY, '%Y-%m') AS month
    FROM range(TIMESTAMP '2022-02-01', TIMESTAMP '2023-01-02', INTERVAL 1 MONTH) r(t)
), versions AS (
    SELECT id, modified, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, landed_at FROM feed_rows LEFT JOIN landed_files USING (land_path)
    WHERE id IS NOT NULL AND modified IS NOT NULL
    UNION ALL
    SELECT id, modified, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, TIMESTAMPTZ '1970-01-01 00:00:00+00' FROM base_state
), restated AS (
    SELECT month, id, address_country FROM versions JOIN months ON modified < t
    QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY modified DESC, title DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, dob DESC NULLS LAST, job DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_email DESC NULLS LAST, address_no DESC NULLS LAST, address_city DESC NULLS LAST, address_country DESC NULLS LAST, address_postcode DESC NULLS LAST, address_street DESC NULLS LAST) = 1
), reported AS (
    SELECT month, id, address_country FROM versions JOIN months ON modified < t AND landed_at < t
    QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY modified DESC, title DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, dob DESC NULLS LAST, job DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_email DESC NULLS LAST, address_no DESC NULLS LAST, address_city DESC NULLS LAST, address_country DESC NULLS LAST, address_postcode DESC NULLS LAST, address_street DESC NULLS LAST) = 1
), members AS (
    SELECT month, id, address_country, max(a) AS was_reported, max(b) AS is_restated
    FROM (SELECT *, 1 AS a, 0 AS b FROM reported UNION ALL SELECT *, 0, 1 FROM restated)
    GROUP BY ALL
)
SELECT month, address_country, CAST(sum(was_reported) AS BIGINT) AS reported, CAST(sum(is_restated) AS BIGINT) AS restated,
       count(*) FILTER (was_reported = 0) AS added, count(*) FILTER (is_restated = 0) AS removed
FROM members GROUP BY month, address_country

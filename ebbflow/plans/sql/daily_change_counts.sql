-- Feed versions per UTC day of modification, split into inserts and updates.
WITH feed_versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified,
               row_number() OVER (PARTITION BY id, modified ORDER BY title DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, dob DESC NULLS LAST, job DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_email DESC NULLS LAST, address_no DESC NULLS LAST, address_city DESC NULLS LAST, address_country DESC NULLS LAST, address_postcode DESC NULLS LAST, address_street DESC NULLS LAST, created DESC NULLS LAST) AS rn
        FROM feed_rows WHERE id IS NOT NULL AND modified IS NOT NULL
    ) WHERE rn = 1
)
SELECT CAST(timezone('UTC', modified) AS DATE) AS day,
       count(*) AS changes,
       sum(CASE WHEN created = modified THEN 1 ELSE 0 END) AS inserts,
       count(*) - sum(CASE WHEN created = modified THEN 1 ELSE 0 END) AS updates,
       count(DISTINCT id) AS ids
FROM feed_versions
GROUP BY 1

-- Per customer: feed versions, first and last change, files and rows of its valid changes.
WITH feed_versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified,
               row_number() OVER (PARTITION BY id, modified ORDER BY title DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, dob DESC NULLS LAST, job DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_email DESC NULLS LAST, address_no DESC NULLS LAST, address_city DESC NULLS LAST, address_country DESC NULLS LAST, address_postcode DESC NULLS LAST, address_street DESC NULLS LAST, created DESC NULLS LAST) AS rn
        FROM feed_rows WHERE id IS NOT NULL AND modified IS NOT NULL
    ) WHERE rn = 1
)
SELECT v.id, v.versions, v.first_modified, v.last_modified, r.files, r.rows
FROM (
    SELECT id, count(*) AS versions, min(modified) AS first_modified, max(modified) AS last_modified
    FROM feed_versions GROUP BY id
) v
JOIN (
    SELECT id, count(DISTINCT land_path) AS files, count(*) AS rows
    FROM feed_rows WHERE id IS NOT NULL AND modified IS NOT NULL GROUP BY id
) r USING (id)

-- Top-level names in landed lines against those in the pinned customer schema.
WITH stray AS (
    SELECT unnest(json_keys(body)) AS field FROM (SELECT CASE WHEN json_valid(body) THEN body END AS body FROM stray_lines) WHERE json_type(body) = 'OBJECT'
), landed AS (
    SELECT field FROM stray UNION
    SELECT field FROM (UNPIVOT (SELECT count(id) AS id, count(title) AS title, count(first_name) AS first_name, count(last_name) AS last_name, count(dob) AS dob, count(job) AS job, count(contact_phone) AS contact_phone, count(contact_email) AS contact_email, count(address_no) AS address_no, count(address_city) AS address_city, count(address_country) AS address_country, count(address_postcode) AS address_postcode, count(address_street) AS address_street, count(created) AS created, count(modified) AS modified FROM feed_rows) ON COLUMNS(*) INTO NAME field VALUE n) WHERE n > 0
), pinned AS (
    SELECT DISTINCT unnest(json_extract_string(schema_json, '$.fields[*].name')) AS field FROM schema_registry WHERE dataset = 'customer'
)
SELECT field, p.field IS NOT NULL AS in_pinned, l.field IS NOT NULL AS in_landed,
       CASE WHEN l.field IS NULL THEN 'missing' WHEN p.field IS NULL THEN 'added' ELSE 'same' END AS status
FROM pinned p FULL JOIN landed l USING (field)

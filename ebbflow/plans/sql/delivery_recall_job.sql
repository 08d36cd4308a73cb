-- Customers whose current record changes when the files landed in one week are withdrawn.
WITH records AS (
    SELECT id, modified, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, false AS withdrawn FROM base_state
    UNION ALL
    SELECT id, modified, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, coalesce(landed_at >= TIMESTAMPTZ '2022-09-05 00:00:00+00' AND landed_at < TIMESTAMPTZ '2022-09-12 00:00:00+00', false)
    FROM feed_rows LEFT JOIN landed_files USING (land_path) WHERE id IS NOT NULL AND modified IS NOT NULL
), before AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified DESC, title DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, dob DESC NULLS LAST, job DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_email DESC NULLS LAST, address_no DESC NULLS LAST, address_city DESC NULLS LAST, address_country DESC NULLS LAST, address_postcode DESC NULLS LAST, address_street DESC NULLS LAST) = 1
), after AS (
    SELECT * FROM records WHERE NOT withdrawn QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified DESC, title DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, dob DESC NULLS LAST, job DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_email DESC NULLS LAST, address_no DESC NULLS LAST, address_city DESC NULLS LAST, address_country DESC NULLS LAST, address_postcode DESC NULLS LAST, address_street DESC NULLS LAST) = 1
)
SELECT b.id, CASE WHEN a.id IS NULL THEN 'removed' ELSE 'restored' END AS action, b.modified AS withdrawn_modified, a.title, a.first_name, a.last_name, a.dob, a.job, a.contact_phone, a.contact_email, a.address_no, a.address_city, a.address_country, a.address_postcode, a.address_street, a.modified
FROM before b LEFT JOIN after a ON a.id = b.id
WHERE a.id IS NULL OR (a.title, a.first_name, a.last_name, a.dob, a.job, a.contact_phone, a.contact_email, a.address_no, a.address_city, a.address_country, a.address_postcode, a.address_street, a.modified) IS DISTINCT FROM (b.title, b.first_name, b.last_name, b.dob, b.job, b.contact_phone, b.contact_email, b.address_no, b.address_city, b.address_country, b.address_postcode, b.address_street, b.modified)

-- Net changes of each daily load: the table after every load day against the table before it.
WITH changes AS (
    SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS load_day
    FROM feed_rows JOIN landed_files USING (land_path)
    WHERE id IS NOT NULL AND modified IS NOT NULL
    UNION ALL
    SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified, DATE '1970-01-01' FROM base_state
), days AS (
    SELECT DISTINCT id, load_day AS as_of FROM changes
), states AS (
    SELECT as_of, c.id, c.title, c.first_name, c.last_name, c.dob, c.job, c.contact_phone, c.contact_email, c.address_no, c.address_city, c.address_country, c.address_postcode, c.address_street, c.created, c.modified
    FROM days JOIN changes c ON c.id = days.id AND c.load_day <= days.as_of
    QUALIFY row_number() OVER (PARTITION BY c.id, as_of ORDER BY modified DESC, title DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, dob DESC NULLS LAST, job DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_email DESC NULLS LAST, address_no DESC NULLS LAST, address_city DESC NULLS LAST, address_country DESC NULLS LAST, address_postcode DESC NULLS LAST, address_street DESC NULLS LAST, load_day, created DESC NULLS LAST) = 1
), pairs AS (
    SELECT a AS now, lag(a) OVER (PARTITION BY a.id ORDER BY a.as_of) AS old FROM states a
), changed AS (
    SELECT * FROM pairs
    WHERE now.as_of > DATE '1970-01-01' AND (old IS NULL OR struct_pack(modified := now.modified, title := now.title, first_name := now.first_name, last_name := now.last_name, dob := now.dob, job := now.job, contact_phone := now.contact_phone, contact_email := now.contact_email, address_no := now.address_no, address_city := now.address_city, address_country := now.address_country, address_postcode := now.address_postcode, address_street := now.address_street) IS DISTINCT FROM struct_pack(modified := old.modified, title := old.title, first_name := old.first_name, last_name := old.last_name, dob := old.dob, job := old.job, contact_phone := old.contact_phone, contact_email := old.contact_email, address_no := old.address_no, address_city := old.address_city, address_country := old.address_country, address_postcode := old.address_postcode, address_street := old.address_street))
)
SELECT now.as_of AS load_day, CASE WHEN old IS NULL THEN 'insert' ELSE 'update_after' END AS op, now.id AS id, now.title AS title, now.first_name AS first_name, now.last_name AS last_name, now.dob AS dob, now.job AS job, now.contact_phone AS contact_phone, now.contact_email AS contact_email, now.address_no AS address_no, now.address_city AS address_city, now.address_country AS address_country, now.address_postcode AS address_postcode, now.address_street AS address_street, now.created AS created, now.modified AS modified FROM changed
UNION ALL
SELECT now.as_of, 'update_before', old.id, old.title, old.first_name, old.last_name, old.dob, old.job, old.contact_phone, old.contact_email, old.address_no, old.address_city, old.address_country, old.address_postcode, old.address_street, old.created, old.modified FROM changed WHERE old IS NOT NULL

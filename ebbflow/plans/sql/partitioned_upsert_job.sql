-- What each daily load from 2022-12-15 on changes in each of the 64 directories of the current-state table.
WITH changes AS (
    SELECT id, modified, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, CASE WHEN landed_at < TIMESTAMPTZ '2022-12-15 00:00:00+00' THEN DATE '1970-01-01' ELSE CAST(landed_at AT TIME ZONE 'UTC' AS DATE) END AS load_day
    FROM feed_rows JOIN landed_files USING (land_path)
    WHERE id IS NOT NULL AND modified IS NOT NULL
    UNION ALL
    SELECT id, modified, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, DATE '1970-01-01' FROM base_state
), days AS (
    SELECT DISTINCT id, load_day AS as_of FROM changes
), states AS (
    SELECT as_of, c.id, modified, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street
    FROM days JOIN changes c ON c.id = days.id AND c.load_day <= days.as_of
    QUALIFY row_number() OVER (PARTITION BY c.id, as_of ORDER BY modified DESC, title DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, dob DESC NULLS LAST, job DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_email DESC NULLS LAST, address_no DESC NULLS LAST, address_city DESC NULLS LAST, address_country DESC NULLS LAST, address_postcode DESC NULLS LAST, address_street DESC NULLS LAST) = 1
), pairs AS (
    SELECT a AS now, lag(a) OVER (PARTITION BY a.id ORDER BY a.as_of) AS old FROM states a
), changed AS (
    SELECT now.as_of AS load_day, CAST((now.id % 64 + 64) % 64 AS INTEGER) AS part, old IS NULL AS is_new
    FROM pairs WHERE now.as_of > DATE '1970-01-01' AND (old IS NULL OR struct_pack(modified := now.modified, title := now.title, first_name := now.first_name, last_name := now.last_name, dob := now.dob, job := now.job, contact_phone := now.contact_phone, contact_email := now.contact_email, address_no := now.address_no, address_city := now.address_city, address_country := now.address_country, address_postcode := now.address_postcode, address_street := now.address_street) IS DISTINCT FROM struct_pack(modified := old.modified, title := old.title, first_name := old.first_name, last_name := old.last_name, dob := old.dob, job := old.job, contact_phone := old.contact_phone, contact_email := old.contact_email, address_no := old.address_no, address_city := old.address_city, address_country := old.address_country, address_postcode := old.address_postcode, address_street := old.address_street))
), born AS (
    SELECT CAST((id % 64 + 64) % 64 AS INTEGER) AS part, min(load_day) AS first_day FROM changes GROUP BY id
), per_load AS (
    SELECT load_day, part, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS replaced FROM changed GROUP BY ALL
)
SELECT load_day, part, inserted, replaced, count(*) AS part_rows
FROM per_load JOIN born USING (part) WHERE first_day <= load_day GROUP BY ALL

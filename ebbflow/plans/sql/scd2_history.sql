-- Type 2 history: distinct consecutive states with validity intervals.
WITH all_changes AS (
    SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified FROM base_state
    UNION ALL
    SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified FROM feed_rows WHERE id IS NOT NULL AND modified IS NOT NULL
), versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, modified ORDER BY title DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, dob DESC NULLS LAST, job DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_email DESC NULLS LAST, address_no DESC NULLS LAST, address_city DESC NULLS LAST, address_country DESC NULLS LAST, address_postcode DESC NULLS LAST, address_street DESC NULLS LAST, created DESC NULLS LAST) AS rn
        FROM all_changes
    ) WHERE rn = 1
), ordered AS (
    SELECT *, lag(struct_pack(title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street)) OVER (PARTITION BY id ORDER BY modified) AS prev_texts,
           row_number() OVER (PARTITION BY id ORDER BY modified) AS pos
    FROM versions
), states AS (
    SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified AS valid_from
    FROM ordered
    WHERE pos = 1 OR prev_texts IS DISTINCT FROM struct_pack(title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street)
)
SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) IS NULL AS is_current
FROM states

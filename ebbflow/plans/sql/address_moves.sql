-- Moves between countries across consecutive versions.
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
    SELECT address_country, lag(address_country) OVER (PARTITION BY id ORDER BY modified) AS prev_country
    FROM versions
)
SELECT prev_country AS from_country, address_country AS to_country, count(*) AS moves
FROM ordered
WHERE prev_country IS NOT NULL AND address_country IS NOT NULL AND prev_country <> address_country
GROUP BY 1, 2

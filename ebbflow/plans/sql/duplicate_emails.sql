-- Normalized e-mails held by two or more current customers, with their ids ascending.
WITH candidates AS (
    SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified, 1 AS is_target FROM base_state
    UNION ALL
    SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified, 0 FROM feed_rows WHERE id IS NOT NULL AND modified IS NOT NULL
), cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC, title DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, dob DESC NULLS LAST, job DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_email DESC NULLS LAST, address_no DESC NULLS LAST, address_city DESC NULLS LAST, address_country DESC NULLS LAST, address_postcode DESC NULLS LAST, address_street DESC NULLS LAST, created DESC NULLS LAST, is_target DESC) AS rn
        FROM candidates
    ) WHERE rn = 1
), norm AS (
    -- Unicode white space (the White_Space property) is stripped from both ends before lower-casing.
    SELECT id, modified,
           lower(regexp_replace(contact_email, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS e,
           regexp_replace(contact_phone, '[^0-9]', '', 'g') AS d
    FROM cur
), directory AS (
    SELECT id,
           CASE WHEN regexp_full_match(e, '[^@\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+@[^@\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\.[^@\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') THEN e END AS email_norm,
           CASE WHEN length(d) >= 7 THEN d END AS phone_digits,
           modified
    FROM norm
)
SELECT email_norm, count(*) AS n_ids, list(id ORDER BY id) AS ids
FROM directory WHERE email_norm IS NOT NULL
GROUP BY email_norm HAVING count(*) >= 2

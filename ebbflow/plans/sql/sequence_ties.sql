-- (id, modified) pairs with two or more distinct payloads among valid changes.
SELECT id, modified, count(*) AS images
FROM (
    SELECT DISTINCT id, modified, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created
    FROM feed_rows WHERE id IS NOT NULL AND modified IS NOT NULL
)
GROUP BY id, modified
HAVING count(*) >= 2

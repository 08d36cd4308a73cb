-- Feed rows occurring two or more times with all sixteen columns equal.
SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified, land_path, count(*) AS copies
FROM feed_rows
GROUP BY ALL
HAVING count(*) >= 2

-- All feed rows ordered by id, nulls first.
SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified, land_path FROM feed_rows ORDER BY id NULLS FIRST

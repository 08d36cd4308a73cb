-- Record images found in two or more distinct landed files.
SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified,
       count(DISTINCT land_path) AS n_files, min(land_path) AS first_path, max(land_path) AS last_path
FROM feed_rows
GROUP BY ALL
HAVING count(DISTINCT land_path) >= 2

-- Customers inserted or changed between the states before 2022-07-01 and before 2023-01-01 (UTC).
WITH all_changes AS (
    SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified FROM base_state
    UNION ALL
    SELECT id, title, first_name, last_name, dob, job, contact_phone, contact_email, address_no, address_city, address_country, address_postcode, address_street, created, modified FROM feed_rows WHERE id IS NOT NULL AND modified IS NOT NULL
), versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, modified ORDER BY title DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, dob DESC NULLS LAST, job DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_email DESC NULLS LAST, address_no DESC NULLS LAST, address_city DESC NULLS LAST, address_country DESC NULLS LAST, address_postcode DESC NULLS LAST, address_street DESC NULLS LAST, created DESC NULLS LAST) AS rn
        FROM all_changes
    ) WHERE rn = 1
), s1 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC) AS rk
                   FROM versions WHERE modified < TIMESTAMPTZ '2022-07-01 00:00:00+00') WHERE rk = 1
), s2 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC) AS rk
                   FROM versions WHERE modified < TIMESTAMPTZ '2023-01-01 00:00:00+00') WHERE rk = 1
), d AS (
    SELECT s2.id,
           CASE WHEN s1.id IS NULL THEN 'inserted'
                WHEN struct_pack(s2.title, s2.first_name, s2.last_name, s2.dob, s2.job, s2.contact_phone,
                                 s2.contact_email, s2.address_no, s2.address_city, s2.address_country,
                                 s2.address_postcode, s2.address_street)
                     IS DISTINCT FROM
                     struct_pack(s1.title, s1.first_name, s1.last_name, s1.dob, s1.job, s1.contact_phone,
                                 s1.contact_email, s1.address_no, s1.address_city, s1.address_country,
                                 s1.address_postcode, s1.address_street) THEN 'updated'
                WHEN s2.modified IS DISTINCT FROM s1.modified OR s2.created IS DISTINCT FROM s1.created THEN 'touched'
           END AS change,
           s1.modified AS modified_before, s2.modified AS modified_after
    FROM s2 LEFT JOIN s1 ON s1.id = s2.id
)
SELECT * FROM d WHERE change IS NOT NULL

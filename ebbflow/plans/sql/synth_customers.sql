-- Ten million seeded customers: words at md5-derived positions of their lists, other attributes by rule.
WITH ids AS (
    SELECT i AS id FROM range(10000000) t(i)
), h AS (
    SELECT id,
           ('0x' || substr(md5('0|' || id || '|title|0'), 1, 8))::BIGINT AS h_title,
           ('0x' || substr(md5('0|' || id || '|first_name|0'), 1, 8))::BIGINT AS h_first,
           ('0x' || substr(md5('0|' || id || '|last_name|0'), 1, 8))::BIGINT AS h_last,
           ('0x' || substr(md5('0|' || id || '|job|0'), 1, 8))::BIGINT AS h_job,
           ('0x' || substr(md5('0|' || id || '|dob|0'), 1, 8))::BIGINT AS h_dob,
           ('0x' || substr(md5('0|' || id || '|phone|0'), 1, 8))::BIGINT AS h_phone,
           ('0x' || substr(md5('0|' || id || '|email|0'), 1, 8))::BIGINT AS h_email,
           ('0x' || substr(md5('0|' || id || '|address_no|0'), 1, 8))::BIGINT AS h_no,
           ('0x' || substr(md5('0|' || id || '|address_city|0'), 1, 8))::BIGINT AS h_city,
           ('0x' || substr(md5('0|' || id || '|address_country|0'), 1, 8))::BIGINT AS h_country,
           ('0x' || substr(md5('0|' || id || '|postcode|0'), 1, 8))::BIGINT AS h_postcode,
           ('0x' || substr(md5('0|' || id || '|address_street|0'), 1, 8))::BIGINT AS h_street
    FROM ids
), p AS (
    -- Word positions: each hash modulo the size of its list (the sizes are uncorrelated scalars).
    SELECT h.*,
           h_title % (SELECT count(*) FROM word_lists WHERE list_name = 'title') AS p_title,
           h_first % (SELECT count(*) FROM word_lists WHERE list_name = 'first_name') AS p_first,
           h_last % (SELECT count(*) FROM word_lists WHERE list_name = 'last_name') AS p_last,
           h_job % (SELECT count(*) FROM word_lists WHERE list_name = 'job') AS p_job,
           h_email % (SELECT count(*) FROM word_lists WHERE list_name = 'email_domain') AS p_email,
           h_city % (SELECT count(*) FROM word_lists WHERE list_name = 'city') AS p_city,
           h_country % (SELECT count(*) FROM word_lists WHERE list_name = 'country') AS p_country,
           h_street % (SELECT count(*) FROM word_lists WHERE list_name = 'street') AS p_street
    FROM h
), w AS (
    SELECT list_name, CAST(position AS BIGINT) AS position, word FROM word_lists
)
SELECT p.id,
       wt.word AS title,
       wf.word AS first_name,
       wl.word AS last_name,
       strftime(DATE '1940-01-01' + CAST(p.h_dob % 23725 AS INTEGER), '%Y-%m-%d') AS dob,
       wj.word AS job,
       '555-' || lpad(CAST(p.h_phone % 10000 AS VARCHAR), 4, '0') AS contact_phone,
       lower(wf.word) || '.' || lower(wl.word) || '@' || wd.word AS contact_email,
       CAST(1 + p.h_no % 400 AS VARCHAR) AS address_no,
       wc.word AS address_city,
       wk.word AS address_country,
       lpad(CAST(p.h_postcode % 100000 AS VARCHAR), 5, '0') AS address_postcode,
       ws.word AS address_street
FROM p
JOIN (SELECT position, word FROM w WHERE list_name = 'title') wt ON wt.position = p.p_title
JOIN (SELECT position, word FROM w WHERE list_name = 'first_name') wf ON wf.position = p.p_first
JOIN (SELECT position, word FROM w WHERE list_name = 'last_name') wl ON wl.position = p.p_last
JOIN (SELECT position, word FROM w WHERE list_name = 'job') wj ON wj.position = p.p_job
JOIN (SELECT position, word FROM w WHERE list_name = 'email_domain') wd ON wd.position = p.p_email
JOIN (SELECT position, word FROM w WHERE list_name = 'city') wc ON wc.position = p.p_city
JOIN (SELECT position, word FROM w WHERE list_name = 'country') wk ON wk.position = p.p_country
JOIN (SELECT position, word FROM w WHERE list_name = 'street') ws ON ws.position = p.p_street

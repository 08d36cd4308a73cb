-- Birth-date texts that are not real YYYY-MM-DD dates, with their row counts.
SELECT dob, count(*) AS rows
FROM feed_rows
WHERE dob IS NOT NULL
  AND NOT (regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND substr(dob, 1, 4) <> '0000'
           AND try_strptime(dob, '%Y-%m-%d') IS NOT NULL)
GROUP BY dob

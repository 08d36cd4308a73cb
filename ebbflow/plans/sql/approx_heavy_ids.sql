-- Keys that hold at least one percent of the rows with a key.
SELECT id, count(*)::DOUBLE AS approx_rows FROM feed_rows WHERE id IS NOT NULL GROUP BY id
HAVING count(*) >= 0.01 * (SELECT count(id) FROM feed_rows)

-- Decoded result records of topics whose whole name ends in -changelog.
WITH -- include: results
SELECT topic, "partition", "offset", k AS key, v AS value FROM res
WHERE NOT wrong AND regexp_full_match(topic, '.*-changelog')

-- Records, decoded and rejected per topic of the task and shift logs.
WITH -- include: tasks
, -- include: shifts
SELECT topic, count(*) AS records, CAST(sum((NOT bad)::INT) AS BIGINT) AS decoded, CAST(sum(bad::INT) AS BIGINT) AS rejected
FROM (SELECT topic, bad FROM task_decoded UNION ALL SELECT topic, bad FROM shift_decoded) GROUP BY topic

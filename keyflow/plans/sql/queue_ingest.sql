-- Task-queue messages in the record layout of topic tasks.
SELECT seq, 'tasks' AS topic, CAST(NULL AS BLOB) AS key, encode(body) AS value, ts AS "timestamp",
       list_transform(headers, lambda h: {'key': h.key, 'value': encode(h.value)}) AS headers
FROM queue_messages WHERE queue = 'dispatch.tasks'

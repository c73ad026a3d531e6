-- Task events keyed by driver, null drivers removed.
WITH -- include: tasks
SELECT driver AS key, task_id, ts, "partition", "offset" FROM task_ev

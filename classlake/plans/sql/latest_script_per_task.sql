WITH s AS (SELECT DISTINCT * FROM scripts WHERE task_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY learner_id, task_id
                                   ORDER BY pushed_at DESC, committed_at DESC, script_id DESC) AS rn FROM s)
SELECT learner_id, task_id, script_id, pushed_at, byte_size FROM r WHERE rn = 1

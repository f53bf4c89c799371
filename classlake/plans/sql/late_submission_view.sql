SELECT DISTINCT s.script_id, s.learner_id, s.task_id, s.pushed_at, t.due_at,
       CAST(floor(epoch_us(s.pushed_at - t.due_at) / 60e6) AS BIGINT) AS late_minutes
FROM scripts s JOIN tasks t USING (task_id) WHERE t.due_at IS NOT NULL AND s.pushed_at > t.due_at

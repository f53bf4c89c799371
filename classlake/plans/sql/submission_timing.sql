WITH s AS (SELECT learner_id, task_id, min(pushed_at) AS first_push FROM scripts WHERE task_id IS NOT NULL GROUP BY 1, 2)
SELECT s.learner_id, s.task_id, s.first_push, epoch_us(s.first_push - t.opens_at) / 3.6e9 AS hours_after_open,
       CAST(datediff('day', CAST(s.first_push AS DATE), CAST(t.due_at AS DATE)) AS INTEGER) AS days_before_due
FROM s JOIN tasks t USING (task_id)

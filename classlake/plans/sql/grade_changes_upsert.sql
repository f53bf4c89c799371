WITH c AS (SELECT DISTINCT change_id, learner_id, task_id, lower(trim(op)) AS op, score, changed_at, source FROM grade_changes
           WHERE lower(trim(op)) = 'upsert'),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY learner_id, task_id ORDER BY changed_at DESC, change_id DESC) AS r FROM c) WHERE r = 1)
SELECT * FROM grades
UNION ALL
SELECT w.change_id, w.learner_id, w.task_id, w.score, 'graded', w.changed_at, w.source FROM w
WHERE NOT EXISTS (SELECT 1 FROM grades g WHERE g.learner_id = w.learner_id AND g.task_id = w.task_id)

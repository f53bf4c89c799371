WITH merged AS (WITH c AS (SELECT DISTINCT change_id, learner_id, task_id, lower(trim(op)) AS op, score, changed_at, source FROM grade_changes),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY learner_id, task_id ORDER BY changed_at DESC, change_id DESC) AS r FROM c) WHERE r = 1)
SELECT g.grade_id, g.learner_id, g.task_id,
       CASE WHEN w.op = 'upsert' THEN w.score ELSE g.score END AS score,
       CASE WHEN w.op = 'upsert' THEN 'graded' ELSE g.status END AS status,
       CASE WHEN w.op = 'upsert' THEN w.changed_at ELSE g.graded_at END AS graded_at,
       CASE WHEN w.op = 'upsert' THEN w.source ELSE g.grader END AS grader
FROM grades g LEFT JOIN w USING (learner_id, task_id) WHERE w.op IS NULL OR w.op <> 'delete'
UNION ALL
SELECT w.change_id, w.learner_id, w.task_id, w.score, 'graded', w.changed_at, w.source FROM w
WHERE w.op = 'upsert' AND NOT EXISTS (SELECT 1 FROM grades g WHERE g.learner_id = w.learner_id AND g.task_id = w.task_id)),
counted AS (SELECT * FROM merged WHERE score IS NOT NULL AND lower(trim(status)) <> 'pending'
            QUALIFY row_number() OVER (PARTITION BY learner_id, task_id ORDER BY graded_at DESC NULLS LAST, grade_id DESC) = 1)
SELECT c.learner_id, c.task_id, l.login, t.title, c.score, 100.0::DOUBLE * c.score::DOUBLE / nullif(t.max_score::DOUBLE, 0) AS pct, c.graded_at
FROM counted c JOIN learners l USING (learner_id) JOIN tasks t USING (task_id)
WHERE NOT coalesce(c.score < 0 OR c.score > t.max_score, false)

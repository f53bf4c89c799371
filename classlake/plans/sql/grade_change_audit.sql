WITH c AS (SELECT DISTINCT change_id, learner_id, task_id, lower(trim(op)) AS op_norm, changed_at, source, score FROM grade_changes),
g AS (SELECT learner_id, task_id, arg_max(score, (coalesce(graded_at, TIMESTAMP '0001-01-01'), grade_id)) AS score FROM grades
      WHERE score IS NOT NULL AND lower(trim(status)) <> 'pending' GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY learner_id, task_id ORDER BY changed_at, change_id) AS change_no,
             CASE WHEN op_norm = 'delete' THEN NULL ELSE score END AS score_after FROM c)
SELECT n.change_id, n.learner_id, n.task_id, n.change_no, n.op_norm, n.changed_at, n.source,
       CASE WHEN n.change_no = 1 THEN g.score ELSE p.score_after END AS score_before, n.score_after
FROM n LEFT JOIN n p ON p.learner_id = n.learner_id AND p.task_id = n.task_id AND p.change_no = n.change_no - 1
LEFT JOIN g ON g.learner_id = n.learner_id AND g.task_id = n.task_id

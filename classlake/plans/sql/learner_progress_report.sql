WITH counted AS (
  SELECT learner_id, task_id, arg_max(score, (graded_at IS NOT NULL, graded_at, grade_id)) AS score
  FROM grades WHERE score IS NOT NULL AND lower(trim(status)) <> 'pending' GROUP BY 1, 2),
s AS (SELECT learner_id, task_id, count(DISTINCT script_id) AS pushes, min(pushed_at) AS first_push
      FROM scripts WHERE task_id IS NOT NULL GROUP BY 1, 2),
pairs AS (SELECT learner_id, task_id FROM s UNION SELECT learner_id, task_id FROM grades)
SELECT p.learner_id, l.login, p.task_id, coalesce(s.pushes, 0)::BIGINT AS pushes, s.first_push,
       counted.score AS final_score, s.first_push <= t.due_at AS started_on_time
FROM pairs p JOIN learners l USING (learner_id) LEFT JOIN s USING (learner_id, task_id)
LEFT JOIN counted USING (learner_id, task_id) LEFT JOIN tasks t ON t.task_id = p.task_id

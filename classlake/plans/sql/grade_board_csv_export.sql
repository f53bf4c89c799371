WITH counted AS (
  SELECT learner_id, task_id, arg_max(score, (graded_at IS NOT NULL, graded_at, grade_id)) AS score
  FROM grades WHERE score IS NOT NULL AND lower(trim(status)) <> 'pending' GROUP BY 1, 2),
j AS (SELECT c.*, t.max_score, t.weight FROM counted c LEFT JOIN tasks t USING (task_id)),
per AS (SELECT learner_id, count(*) AS n, sum(score) AS total,
          sum(weight * score::DOUBLE / max_score::DOUBLE) FILTER (WHERE max_score IS NOT NULL) AS ws,
          sum(weight) FILTER (WHERE max_score IS NOT NULL) AS w FROM j GROUP BY 1)
SELECT e.learner_id, l.login, l.full_name, coalesce(n, 0)::BIGINT AS tasks_graded, coalesce(total, 0)::DECIMAL(10,2) AS total_score,
       100.0 * ws / w AS weighted_pct
FROM (SELECT DISTINCT learner_id FROM grades) e LEFT JOIN per USING (learner_id) LEFT JOIN learners l ON l.learner_id = e.learner_id

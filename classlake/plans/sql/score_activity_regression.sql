WITH counted AS (
  SELECT learner_id, task_id, arg_max(score, (graded_at IS NOT NULL, graded_at, grade_id)) AS score
  FROM grades WHERE score IS NOT NULL AND lower(trim(status)) <> 'pending' GROUP BY 1, 2),
p AS (SELECT learner_id, task_id, count(DISTINCT script_id) AS x FROM scripts WHERE task_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT c.task_id, coalesce(p.x, 0)::DOUBLE AS x, c.score::DOUBLE / t.max_score::DOUBLE AS y
      FROM counted c JOIN tasks t USING (task_id) LEFT JOIN p USING (learner_id, task_id)),
a AS (SELECT task_id, count(*)::BIGINT AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
             avg(x) AS mx, avg(y) AS my FROM d GROUP BY 1 HAVING count(*) >= 3)
SELECT task_id, n, CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2 FROM a

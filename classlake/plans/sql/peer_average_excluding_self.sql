WITH g AS (SELECT grade_id, task_id, score FROM grades WHERE score IS NOT NULL)
SELECT a.grade_id, a.task_id, a.score, avg(b.score::DOUBLE) AS peer_mean, a.score::DOUBLE - avg(b.score::DOUBLE) AS diff
FROM g a LEFT JOIN g b ON a.task_id = b.task_id AND a.grade_id <> b.grade_id
GROUP BY a.grade_id, a.task_id, a.score

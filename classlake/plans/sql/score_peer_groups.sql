WITH g AS (SELECT grade_id, task_id, score FROM grades WHERE score IS NOT NULL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY task_id ORDER BY score) AS gr FROM g)
SELECT a.grade_id, a.task_id, a.score, sum(b.score)::DECIMAL(15,2) AS group_sum, count(*)::BIGINT AS group_rows
FROM r a JOIN r b ON a.task_id = b.task_id AND b.gr BETWEEN a.gr - 1 AND a.gr
GROUP BY a.grade_id, a.task_id, a.score

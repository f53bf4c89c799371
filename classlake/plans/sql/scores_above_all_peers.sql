SELECT a.grade_id, a.task_id, a.score,
  CASE WHEN count(b.grade_id) = 0 THEN TRUE
       WHEN a.score IS NOT NULL AND bool_or(b.score >= a.score) THEN FALSE
       WHEN a.score IS NULL OR bool_or(b.score IS NULL) THEN NULL
       ELSE TRUE END AS beats_all
FROM grades a LEFT JOIN grades b ON a.task_id = b.task_id AND a.learner_id <> b.learner_id
GROUP BY a.grade_id, a.task_id, a.score

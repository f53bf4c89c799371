SELECT s.* FROM statement_log s LEFT JOIN learners l ON l.learner_id = s.learner_id
WHERE NOT coalesce(l.left_at IS NOT NULL AND s.started_at > l.left_at, FALSE)

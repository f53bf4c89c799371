SELECT grade_id, learner_id, task_id, score FROM grades WHERE score IS NOT NULL
  AND score >= coalesce((SELECT score FROM grades WHERE score IS NOT NULL ORDER BY score DESC LIMIT 1 OFFSET 9), -1e9)

SELECT c.cohort_id, t.task_id,
  (SELECT count(DISTINCT g.learner_id) FROM grades g JOIN learners l USING (learner_id)
   WHERE l.cohort_id = c.cohort_id AND g.task_id = t.task_id AND g.score IS NOT NULL)::BIGINT AS graded_learners
FROM cohorts c CROSS JOIN tasks t

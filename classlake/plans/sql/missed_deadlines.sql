WITH RECURSIVE up AS (
  SELECT DISTINCT cohort_id, cohort_id AS reached FROM learners WHERE cohort_id IS NOT NULL
  UNION SELECT up.cohort_id, c.parent_id FROM up JOIN cohorts c ON c.cohort_id = up.reached WHERE c.parent_id IS NOT NULL)
SELECT l.learner_id, t.task_id, t.due_at,
       (SELECT min(pushed_at) FROM scripts s WHERE s.learner_id = l.learner_id AND s.task_id = t.task_id) AS first_late_push
FROM learners l JOIN tasks t ON t.cohort_id IS NULL OR EXISTS (FROM up WHERE up.cohort_id = l.cohort_id AND up.reached = t.cohort_id)
WHERE l.enrolled_at <= t.due_at AND (l.left_at IS NULL OR l.left_at > t.due_at)
  AND NOT EXISTS (FROM scripts s WHERE s.learner_id = l.learner_id AND s.task_id = t.task_id AND s.pushed_at <= t.due_at)

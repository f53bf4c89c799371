WITH t AS (SELECT learner_id, coalesce(sum(score), 0)::DECIMAL(12,2) AS total_score FROM grades GROUP BY 1)
SELECT l.cohort_id, t.learner_id, t.total_score,
  CAST(row_number() OVER (PARTITION BY l.cohort_id ORDER BY t.total_score DESC, t.learner_id) AS INTEGER) AS row_num,
  CAST(rank() OVER (PARTITION BY l.cohort_id ORDER BY t.total_score DESC) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY l.cohort_id ORDER BY t.total_score DESC) AS INTEGER) AS dense
FROM t JOIN learners l USING (learner_id) WHERE l.cohort_id IS NOT NULL

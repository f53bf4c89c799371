WITH log AS (SELECT DISTINCT * FROM statement_log), j AS (SELECT l.cohort_id, date_trunc('week', s.started_at)::DATE AS week_start, s.learner_id, s.sqlstate
  FROM log s JOIN learners l USING (learner_id) WHERE l.cohort_id IS NOT NULL),
a AS (SELECT cohort_id, week_start, count(*)::BIGINT AS statements, count(DISTINCT learner_id)::BIGINT AS active,
             (count(*) FILTER (WHERE (sqlstate IS NOT NULL AND sqlstate <> '00000')))::DOUBLE / count(*) AS fail_rate FROM j GROUP BY 1, 2)
SELECT a.cohort_id, a.week_start, a.statements, a.active, a.fail_rate,
       CAST(dense_rank() OVER (PARTITION BY a.week_start ORDER BY a.statements DESC) AS INTEGER) AS week_rank,
       a.statements - p.statements AS change
FROM a LEFT JOIN a p ON p.cohort_id = a.cohort_id AND p.week_start = a.week_start - INTERVAL 7 DAY

WITH log AS (SELECT DISTINCT * FROM statement_log), j AS (SELECT l.learner_id, l.command, r.cohort_id FROM log l LEFT JOIN learners r USING (learner_id))
SELECT CAST(CASE grouping(cohort_id, command) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       cohort_id, command, count(*)::BIGINT AS statements, count(DISTINCT learner_id)::BIGINT AS learners
FROM j GROUP BY ROLLUP (cohort_id, command)

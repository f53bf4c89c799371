WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT l.cohort_id, count(*)::BIGINT AS statements, count(DISTINCT s.learner_id)::BIGINT AS learners,
       count(*) FILTER (WHERE s.sqlstate IS NOT NULL AND s.sqlstate <> '00000')::BIGINT AS failed, max(s.started_at) AS last_started_at
FROM log s LEFT JOIN learners l USING (learner_id) GROUP BY 1

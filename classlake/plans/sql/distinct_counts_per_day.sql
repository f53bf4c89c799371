WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT CAST(started_at AS DATE) AS day, count(DISTINCT learner_id)::BIGINT AS learners,
       count(DISTINCT session_id)::BIGINT AS sessions, count(DISTINCT statement)::BIGINT AS texts,
       count(*)::BIGINT AS statements
FROM log GROUP BY 1

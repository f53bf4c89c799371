WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT CAST(isodow(started_at) AS INTEGER) AS iso_dow, CAST(hour(started_at) AS INTEGER) AS hour,
       count(*)::BIGINT AS statements, count(*) FILTER (WHERE (sqlstate IS NOT NULL AND sqlstate <> '00000'))::BIGINT AS failed,
       count(DISTINCT learner_id)::BIGINT AS learners
FROM log GROUP BY 1, 2

WITH log AS (SELECT DISTINCT * FROM statement_log), d AS (SELECT CAST(started_at AS DATE) AS day, count(*) AS n, count(DISTINCT learner_id) AS l FROM log GROUP BY 1),
days AS (SELECT CAST(x AS DATE) AS day FROM range((SELECT min(day) FROM d), (SELECT max(day) FROM d) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x))
SELECT days.day, coalesce(n, 0)::BIGINT AS statements, coalesce(l, 0)::BIGINT AS learners FROM days LEFT JOIN d USING (day)

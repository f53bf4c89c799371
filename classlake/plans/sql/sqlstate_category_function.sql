WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT CASE WHEN sqlstate IS NULL OR sqlstate = '00000' THEN 'ok' WHEN sqlstate = '42601' THEN 'syntax'
            WHEN sqlstate IN ('42P01', '42703', '42883') THEN 'missing object'
            WHEN sqlstate LIKE '23%' THEN 'constraint' WHEN sqlstate LIKE '22%' THEN 'data' ELSE 'other' END AS category,
       count(*)::BIGINT AS statements, count(DISTINCT learner_id)::BIGINT AS learners
FROM log GROUP BY 1

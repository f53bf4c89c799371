WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT learner_id, statement, (count(*) - count(*) FILTER (WHERE (sqlstate IS NOT NULL AND sqlstate <> '00000')))::BIGINT AS extra_runs
FROM log GROUP BY 1, 2 HAVING count(*) - count(*) FILTER (WHERE (sqlstate IS NOT NULL AND sqlstate <> '00000')) > 1

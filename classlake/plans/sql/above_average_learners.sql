WITH log AS (SELECT DISTINCT * FROM statement_log), per AS (SELECT learner_id, count(*)::BIGINT AS statements FROM log GROUP BY 1)
SELECT learner_id, statements, (SELECT avg(statements) FROM per) AS mean_statements
FROM per WHERE statements > (SELECT avg(statements) FROM per)

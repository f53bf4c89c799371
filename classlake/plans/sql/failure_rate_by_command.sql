WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT command, count(*)::BIGINT AS statements,
       count(*) FILTER (WHERE (sqlstate IS NOT NULL AND sqlstate <> '00000'))::BIGINT AS failed,
       (count(*) FILTER (WHERE (sqlstate IS NOT NULL AND sqlstate <> '00000')))::DOUBLE / count(*) AS fail_rate,
       avg(duration_ms) AS mean_ms
FROM log GROUP BY command HAVING count(*) >= 10

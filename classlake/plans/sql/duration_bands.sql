WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT CASE WHEN duration_ms IS NULL THEN 'unknown' WHEN duration_ms < 10 THEN 'fast'
            WHEN duration_ms < 1000 THEN 'normal' WHEN duration_ms < 60000 THEN 'slow' ELSE 'very slow' END AS band,
       count(*)::BIGINT AS statements, count(*) FILTER (WHERE (sqlstate IS NOT NULL AND sqlstate <> '00000'))::BIGINT AS failed
FROM log GROUP BY 1

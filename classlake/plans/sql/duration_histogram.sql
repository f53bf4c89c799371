WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT CAST(CASE WHEN duration_ms > 0 THEN
         CASE WHEN log10(duration_ms) < -1 THEN 0 WHEN log10(duration_ms) >= 5 THEN 13
              ELSE floor((log10(duration_ms) + 1) / 0.5) + 1 END END AS INTEGER) AS bucket,
       count(*)::BIGINT AS statements
FROM log GROUP BY 1

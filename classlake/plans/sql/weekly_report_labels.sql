WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT date_trunc('week', started_at)::DATE AS week_start,
       strftime(date_trunc('week', started_at), '%G-W%V') AS week_label,
       strftime(date_trunc('week', started_at), '%d.%m.%Y') AS start_text,
       count(*)::BIGINT AS statements,
       CASE WHEN avg(duration_ms) IS NOT NULL THEN printf('%.2f', round(avg(duration_ms)::DECIMAL(38,6), 2)) END AS avg_ms_text
FROM log GROUP BY 1, 2, 3

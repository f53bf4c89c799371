WITH log AS (SELECT DISTINCT * FROM statement_log WHERE session_id IS NOT NULL),
o AS (SELECT session_id, started_at, (sqlstate IS NOT NULL AND sqlstate <> '00000') AS f,
        sum(CASE WHEN (sqlstate IS NOT NULL AND sqlstate <> '00000') THEN 0 ELSE 1 END) OVER (PARTITION BY session_id ORDER BY started_at, log_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS oks FROM log),
per AS (SELECT session_id, count(*) AS statements, count(*) FILTER (WHERE f) AS failed,
               min(started_at) AS first_at, max(started_at) AS last_at,
               CASE WHEN bool_or(NOT f) THEN count(*) FILTER (WHERE f AND oks = 0) END AS fbs
        FROM o GROUP BY 1)
SELECT d.session_id, d.learner_id, l.login, d.client.app AS app,
       coalesce(per.statements, 0)::BIGINT AS statements, coalesce(per.failed, 0)::BIGINT AS failed,
       per.first_at, per.last_at, epoch_us(per.last_at - per.first_at) / 1e6 AS span_seconds,
       per.fbs::BIGINT AS fails_before_success
FROM db_sessions d LEFT JOIN per USING (session_id) LEFT JOIN learners l ON l.learner_id = d.learner_id

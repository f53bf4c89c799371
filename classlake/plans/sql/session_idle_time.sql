WITH log AS (SELECT DISTINCT * FROM statement_log WHERE session_id IS NOT NULL),
g AS (SELECT learner_id,
             epoch_us(started_at - lag(started_at) OVER (PARTITION BY session_id ORDER BY started_at, log_seq)) / 1e6 AS gap
      FROM log)
SELECT learner_id, count(*) FILTER (WHERE gap > 600)::BIGINT AS gaps,
       coalesce(sum(gap) FILTER (WHERE gap > 600) / 3600.0, 0.0) AS idle_hours
FROM g GROUP BY learner_id

WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT log_seq, learner_id,
  count(*) FILTER (WHERE (sqlstate IS NOT NULL AND sqlstate <> '00000')) OVER (PARTITION BY learner_id ORDER BY started_at, log_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS failures_so_far,
  avg(duration_ms) OVER (PARTITION BY learner_id ORDER BY started_at, log_seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS moving_ms
FROM log

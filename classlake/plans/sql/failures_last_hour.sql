WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT log_seq, learner_id, started_at,
  count(*) FILTER (WHERE (sqlstate IS NOT NULL AND sqlstate <> '00000')) OVER w AS failures_1h, count(*) OVER w AS statements_1h
FROM log WINDOW w AS (PARTITION BY learner_id ORDER BY started_at RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)

WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT log_seq, learner_id, command, duration_ms FROM log
WHERE command IN ('SELECT', 'UPDATE', 'DELETE') AND duration_ms BETWEEN 1000 AND 60000

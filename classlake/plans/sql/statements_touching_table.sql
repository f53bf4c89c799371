WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT log_seq, learner_id, started_at FROM log
WHERE regexp_matches(lower(statement), '(^|[^\pL\pN_])bookings([^\pL\pN_]|$)')

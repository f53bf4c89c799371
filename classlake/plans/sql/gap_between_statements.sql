WITH log AS (SELECT DISTINCT * FROM statement_log WHERE session_id IS NOT NULL)
SELECT log_seq, session_id, lag(log_seq) OVER w AS prev_log_seq,
       epoch_us(started_at - lag(started_at) OVER w) / 1e6 AS gap_seconds,
       lead(command) OVER w AS next_command, row_number() OVER w = 1 AS is_first
FROM log WINDOW w AS (PARTITION BY session_id ORDER BY started_at, log_seq)

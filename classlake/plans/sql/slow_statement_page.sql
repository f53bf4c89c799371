WITH log AS (SELECT DISTINCT * FROM statement_log),
r AS (SELECT CAST(row_number() OVER (ORDER BY duration_ms DESC NULLS LAST, log_seq) AS INTEGER) AS position,
             log_seq, learner_id, duration_ms FROM log)
SELECT * FROM r WHERE position BETWEEN 201 AND 300

WITH log AS (SELECT DISTINCT * FROM statement_log), r AS (
  SELECT learner_id, log_seq, duration_ms,
         row_number() OVER (PARTITION BY learner_id ORDER BY duration_ms DESC, log_seq) AS rank
  FROM log WHERE duration_ms IS NOT NULL AND learner_id IN (SELECT learner_id FROM learners))
SELECT learner_id, CAST(rank AS INTEGER) AS rank, log_seq, duration_ms FROM r WHERE rank <= 3

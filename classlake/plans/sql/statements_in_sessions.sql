WITH log AS (SELECT DISTINCT * FROM statement_log WHERE session_id IS NULL),
c AS (SELECT s.log_seq, d.session_id, d.connected_at FROM log s JOIN db_sessions d
        ON d.learner_id = s.learner_id AND d.connected_at <= s.started_at
       AND (d.disconnected_at IS NULL OR s.started_at < d.disconnected_at)),
b AS (SELECT log_seq, arg_max(session_id, (connected_at, session_id)) AS session_id FROM c GROUP BY 1)
SELECT s.log_seq, s.learner_id, s.started_at, b.session_id FROM log s LEFT JOIN b USING (log_seq)

WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT *, CAST(started_at AS DATE) AS day, (sqlstate IS NULL OR sqlstate = '00000') AS ok FROM log s
WHERE session_id IS NULL OR EXISTS (SELECT 1 FROM db_sessions d WHERE d.session_id = s.session_id)

SELECT d.session_id, d.learner_id, d.db_user, d.client, d.client_addr, d.connected_at,
       coalesce(d.disconnected_at, m.last) AS disconnected_at
FROM db_sessions d LEFT JOIN (SELECT session_id, max(started_at) AS last FROM statement_log GROUP BY 1) m USING (session_id)

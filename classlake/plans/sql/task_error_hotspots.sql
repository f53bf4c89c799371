WITH around AS (SELECT DISTINCT p.task_id, s.session_id, s.learner_id FROM scripts p JOIN db_sessions s ON s.learner_id = p.learner_id
  AND p.pushed_at BETWEEN s.connected_at - INTERVAL 24 HOURS AND s.connected_at + INTERVAL 24 HOURS WHERE p.task_id IN (SELECT task_id FROM tasks)),
e AS (SELECT a.task_id, left(l.sqlstate, 2) AS error_class, count(DISTINCT l.log_seq) AS failures, count(DISTINCT a.learner_id) AS learners
      FROM around a JOIN statement_log l USING (session_id) WHERE l.sqlstate <> '00000' GROUP BY ALL)
SELECT *, failures / sum(failures) OVER (PARTITION BY task_id) AS share, rank() OVER (PARTITION BY task_id ORDER BY failures DESC) AS share_rank FROM e

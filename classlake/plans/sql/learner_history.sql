WITH e AS (
SELECT learner_id, enrolled_at AS happened_at, 'enrolled' AS kind, learner_id AS source_id, NULL::INT AS task_id FROM learners
UNION SELECT learner_id, left_at, 'left', learner_id, NULL FROM learners
UNION SELECT learner_id, connected_at, 'connected', session_id, NULL FROM db_sessions
UNION SELECT learner_id, disconnected_at, 'disconnected', session_id, NULL FROM db_sessions
UNION SELECT learner_id, started_at, 'statement', log_seq, NULL FROM statement_log
UNION SELECT learner_id, pushed_at, 'pushed', script_id, task_id FROM scripts
UNION SELECT learner_id, changed_at, 'grade_change', change_id, task_id FROM grade_changes)
SELECT learner_id, row_number() OVER (PARTITION BY learner_id ORDER BY happened_at, kind, source_id) AS event_no, happened_at, kind, source_id, task_id
FROM e WHERE happened_at IS NOT NULL

SELECT 'grades_key_unique' AS check_name, (SELECT count(*) FROM (SELECT 1 FROM grades GROUP BY learner_id, task_id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'login_unique', (SELECT count(*) FROM (SELECT 1 FROM learners GROUP BY lower(trim(login)) HAVING count(*) > 1))
UNION ALL SELECT 'log_seq_unique', (SELECT count(*) FROM (SELECT 1 FROM statement_log GROUP BY log_seq HAVING count(*) > 1))
UNION ALL SELECT 'session_learner_fk', (SELECT count(*) FROM db_sessions d WHERE learner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM learners l WHERE l.learner_id = d.learner_id))
UNION ALL SELECT 'log_session_fk', (SELECT count(DISTINCT log_seq) FROM statement_log s WHERE session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM db_sessions d WHERE d.session_id = s.session_id))
UNION ALL SELECT 'script_task_fk', (SELECT count(DISTINCT script_id) FROM scripts s WHERE task_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tasks t WHERE t.task_id = s.task_id))
UNION ALL SELECT 'cohort_parent_fk', (SELECT count(*) FROM cohorts c WHERE parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cohorts p WHERE p.cohort_id = c.parent_id))

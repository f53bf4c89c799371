SELECT 'cohorts' AS table_name, (SELECT count(*) FROM cohorts)::BIGINT AS row_count, (SELECT count(DISTINCT cohort_id) FROM cohorts)::BIGINT AS distinct_keys, ((SELECT count(*) FROM cohorts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cohorts)))::BIGINT AS repeated_rows
UNION ALL
SELECT 'tasks' AS table_name, (SELECT count(*) FROM tasks)::BIGINT AS row_count, (SELECT count(DISTINCT task_id) FROM tasks)::BIGINT AS distinct_keys, ((SELECT count(*) FROM tasks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tasks)))::BIGINT AS repeated_rows
UNION ALL
SELECT 'learners' AS table_name, (SELECT count(*) FROM learners)::BIGINT AS row_count, (SELECT count(DISTINCT learner_id) FROM learners)::BIGINT AS distinct_keys, ((SELECT count(*) FROM learners) - (SELECT count(*) FROM (SELECT DISTINCT * FROM learners)))::BIGINT AS repeated_rows
UNION ALL
SELECT 'db_sessions' AS table_name, (SELECT count(*) FROM db_sessions)::BIGINT AS row_count, (SELECT count(DISTINCT session_id) FROM db_sessions)::BIGINT AS distinct_keys, ((SELECT count(*) FROM db_sessions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM db_sessions)))::BIGINT AS repeated_rows
UNION ALL
SELECT 'statement_log' AS table_name, (SELECT count(*) FROM statement_log)::BIGINT AS row_count, (SELECT count(DISTINCT log_seq) FROM statement_log)::BIGINT AS distinct_keys, ((SELECT count(*) FROM statement_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM statement_log)))::BIGINT AS repeated_rows
UNION ALL
SELECT 'scripts' AS table_name, (SELECT count(*) FROM scripts)::BIGINT AS row_count, (SELECT count(DISTINCT script_id) FROM scripts)::BIGINT AS distinct_keys, ((SELECT count(*) FROM scripts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scripts)))::BIGINT AS repeated_rows
UNION ALL
SELECT 'grades' AS table_name, (SELECT count(*) FROM grades)::BIGINT AS row_count, (SELECT count(DISTINCT grade_id) FROM grades)::BIGINT AS distinct_keys, ((SELECT count(*) FROM grades) - (SELECT count(*) FROM (SELECT DISTINCT * FROM grades)))::BIGINT AS repeated_rows
UNION ALL
SELECT 'grade_changes' AS table_name, (SELECT count(*) FROM grade_changes)::BIGINT AS row_count, (SELECT count(DISTINCT change_id) FROM grade_changes)::BIGINT AS distinct_keys, ((SELECT count(*) FROM grade_changes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM grade_changes)))::BIGINT AS repeated_rows
UNION ALL
SELECT 'roster_lines' AS table_name, (SELECT count(*) FROM roster_lines)::BIGINT AS row_count, (SELECT count(DISTINCT (upload_id, line_no)) FROM roster_lines)::BIGINT AS distinct_keys, ((SELECT count(*) FROM roster_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM roster_lines)))::BIGINT AS repeated_rows

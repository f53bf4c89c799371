WITH a AS (SELECT learner_id, first_value(learner_id) OVER (PARTITION BY lower(trim(login)) ORDER BY enrolled_at, learner_id) AS kept_id FROM learners),
r AS (SELECT learner_id FROM db_sessions UNION ALL SELECT learner_id FROM statement_log UNION ALL SELECT learner_id FROM scripts
      UNION ALL SELECT learner_id FROM grades UNION ALL SELECT learner_id FROM grade_changes)
SELECT a.learner_id, kept_id, count(r.learner_id) AS moved_rows
FROM a LEFT JOIN r ON r.learner_id = a.learner_id AND a.learner_id <> kept_id GROUP BY ALL

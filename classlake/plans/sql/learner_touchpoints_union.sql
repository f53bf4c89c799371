WITH u AS (SELECT DISTINCT learner_id, 1 AS s FROM db_sessions UNION SELECT DISTINCT learner_id, 2 FROM scripts
           UNION SELECT DISTINCT learner_id, 3 FROM grades UNION SELECT DISTINCT learner_id, 4 FROM grade_changes)
SELECT learner_id, CAST(count(DISTINCT s) AS INTEGER) AS sources FROM u WHERE learner_id IS NOT NULL GROUP BY 1

SELECT learner_id, login FROM learners l
WHERE EXISTS (SELECT 1 FROM statement_log s WHERE s.learner_id = l.learner_id AND (sqlstate IS NOT NULL AND sqlstate <> '00000'))

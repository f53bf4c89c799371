SELECT cohort_id, to_json({'cohort_id': cohort_id, 'learners': list({'id': learner_id, 'login': login, 'email': email} ORDER BY learner_id)})::VARCHAR AS doc
FROM learners WHERE cohort_id IS NOT NULL GROUP BY cohort_id

SELECT l.learner_id, l.login, l.mentor_id, m.login AS mentor_login, l.cohort_id = m.cohort_id AS same_cohort
FROM learners l LEFT JOIN learners m ON m.learner_id = l.mentor_id WHERE l.mentor_id IS NOT NULL

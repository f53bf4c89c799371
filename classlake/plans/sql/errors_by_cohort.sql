WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT c.cohort_id, trim(c.name) AS cohort_name, count(*)::BIGINT AS statements,
       count(*) FILTER (WHERE (sqlstate IS NOT NULL AND sqlstate <> '00000'))::BIGINT AS failed,
       (count(*) FILTER (WHERE (sqlstate IS NOT NULL AND sqlstate <> '00000')))::DOUBLE / count(*) AS fail_rate
FROM log s JOIN learners l USING (learner_id) JOIN cohorts c ON c.cohort_id = l.cohort_id
GROUP BY c.cohort_id, c.name

WITH log AS (SELECT DISTINCT * FROM statement_log),
w AS (SELECT DISTINCT learner_id, date_trunc('week', started_at)::DATE AS week FROM log),
l AS (SELECT learner_id, cohort_id, date_trunc('week', enrolled_at)::DATE AS enrol_week FROM learners),
size AS (SELECT cohort_id, enrol_week, count(*)::BIGINT AS enrolled FROM l GROUP BY 1, 2),
a AS (SELECT l.cohort_id, l.enrol_week, CAST(datediff('day', l.enrol_week, w.week) / 7 AS INTEGER) AS week_offset,
             count(*)::BIGINT AS active
      FROM w JOIN l USING (learner_id) GROUP BY 1, 2, 3)
SELECT a.cohort_id, a.enrol_week, a.week_offset, size.enrolled, a.active, a.active::DOUBLE / size.enrolled AS share
FROM a JOIN size ON a.cohort_id IS NOT DISTINCT FROM size.cohort_id AND a.enrol_week = size.enrol_week

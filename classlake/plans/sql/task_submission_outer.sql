WITH s AS (SELECT task_id, count(DISTINCT learner_id) AS submitters, count(DISTINCT script_id) AS scripts
           FROM scripts WHERE task_id IS NOT NULL GROUP BY 1)
SELECT coalesce(t.task_id, s.task_id) AS task_id, t.title, coalesce(s.submitters, 0)::BIGINT AS submitters,
       coalesce(s.scripts, 0)::BIGINT AS scripts
FROM tasks t FULL OUTER JOIN s ON s.task_id = t.task_id

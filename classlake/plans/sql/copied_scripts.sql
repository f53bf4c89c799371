WITH s AS (SELECT DISTINCT script_id, learner_id, task_id, pushed_at,
                  sha256(lower(regexp_replace(body, '\s', '', 'g'))) AS body_key FROM scripts WHERE task_id IS NOT NULL)
SELECT task_id, body_key, list_sort(list(DISTINCT learner_id)) AS learners,
       arg_min(learner_id, (pushed_at, learner_id)) AS first_learner, count(DISTINCT script_id)::BIGINT AS scripts
FROM s GROUP BY 1, 2 HAVING count(DISTINCT learner_id) >= 2

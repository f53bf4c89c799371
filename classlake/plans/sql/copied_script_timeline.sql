WITH s AS (SELECT DISTINCT script_id, learner_id, task_id, pushed_at,
                  sha256(lower(regexp_replace(body, '\s', '', 'g'))) AS body_key FROM scripts WHERE task_id IS NOT NULL),
f AS (SELECT task_id, body_key, learner_id, min(pushed_at) AS first_push FROM s GROUP BY 1, 2, 3),
g AS (SELECT *, count(*) OVER (PARTITION BY task_id, body_key) AS n,
             min(first_push) OVER (PARTITION BY task_id, body_key) AS g0 FROM f)
SELECT task_id, body_key, learner_id, first_push,
       CAST(row_number() OVER (PARTITION BY task_id, body_key ORDER BY first_push, learner_id) AS INTEGER) AS position,
       epoch_us(first_push - g0) / 3.6e9 AS hours_after_first
FROM g WHERE n >= 2

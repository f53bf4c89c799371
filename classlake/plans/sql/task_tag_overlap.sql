WITH t AS (SELECT DISTINCT task_id, lower(tag) AS tag FROM (SELECT task_id, unnest(topic_tags) AS tag FROM tasks) WHERE tag IS NOT NULL)
SELECT a.task_id AS task_a, b.task_id AS task_b, list_sort(list(a.tag)) AS shared, CAST(count(*) AS INTEGER) AS n_shared
FROM t a JOIN t b ON a.tag = b.tag AND a.task_id < b.task_id GROUP BY 1, 2

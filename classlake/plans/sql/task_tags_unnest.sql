SELECT task_id, CAST(i AS INTEGER) AS ordinality, topic_tags[i] AS tag
FROM tasks, range(1, len(topic_tags) + 1) r(i) WHERE topic_tags IS NOT NULL

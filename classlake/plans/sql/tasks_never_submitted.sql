SELECT task_id, title FROM tasks t WHERE NOT EXISTS (SELECT 1 FROM scripts s WHERE s.task_id = t.task_id)

WITH s AS (SELECT DISTINCT script_id, learner_id, task_id, pushed_at FROM scripts WHERE task_id IS NOT NULL),
c AS (SELECT DISTINCT * FROM grade_changes),
m AS (SELECT s.script_id, arg_max(c.change_id, (c.changed_at, c.change_id)) AS change_id
      FROM s JOIN c ON c.learner_id = s.learner_id AND c.task_id = s.task_id AND c.changed_at <= s.pushed_at GROUP BY 1)
SELECT s.script_id, s.learner_id, s.task_id, s.pushed_at, m.change_id, lower(trim(c.op)) AS op_norm, c.score
FROM s LEFT JOIN m USING (script_id) LEFT JOIN c ON c.change_id = m.change_id
